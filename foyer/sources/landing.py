"""Read uploaded CSV files as numbered lines.

Files are read as text rather than with Spark's CSV reader, because a rejected line must be preserved verbatim with its
line number and all of its errors.

An upload is either a single file or a folder whose `part-*` files are concatenated in name order. It must appear
atomically, for example by being renamed from `.csv.tmp` once it is complete.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foyer.functions.dates import to_utc
from foyer.operators.frames import RowFilter, aggregate, all_rows, project
from foyer.operators.joins import lookup_join
from foyer.operators.ordering import exclusive_running_total
from foyer.sources.folders import Folder, escape_glob
from foyer.sources.inputs import FILE_STREAM_OPTIONS
from foyer.sources.scratch import cached

LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
TEXT_COLUMNS = {
    "part_name": "_metadata.file_name",
    "split_start": "_metadata.file_block_start",
    "raw_line": "if(endswith(value, '\\r'), left(value, length(value) - 1), value)",
}


def list_uploads(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return `source_file` and `arrived_at` for all files under `landing_dir` without opening them."""
    files_df = spark.read.load(
        landing_dir, format="binaryFile", recursiveFileLookup=True
    )
    return project(files_df, **_file_metadata_columns(spark, landing_dir))


def stream_uploads(spark: SparkSession, landing_dir: str, max_bytes: int) -> DataFrame:
    """Stream the `list_uploads` metadata, emitting each file once and about `max_bytes` of files per micro-batch."""
    reader = spark.readStream.options(
        **FILE_STREAM_OPTIONS, maxBytesPerTrigger=max_bytes
    )
    return project(
        reader.load(landing_dir, "binaryFile", LISTING_SCHEMA),
        **_file_metadata_columns(spark, landing_dir),
    )


def read_uploads(
    spark: SparkSession, landing_dir: str, upload_names: Sequence[str] = ()
) -> DataFrame:
    """Read the named uploads (by default, all under `landing_dir`) as text for `numbered_lines`."""
    paths = [
        f"{landing_dir.rstrip('/')}/{escape_glob(name)}" for name in upload_names
    ] or [landing_dir]
    return project(
        spark.read.options(**TEXT_OPTIONS).text(paths),
        **_file_metadata_columns(spark, landing_dir),
        **TEXT_COLUMNS,
    )


@contextmanager
def numbered_lines(
    uploads: DataFrame, only: RowFilter = all_rows
) -> Iterator[DataFrame]:
    """Yield a DataFrame of (source_file, line_no, arrived_at, raw_line) for use inside the `with` block.

    Large files are read in parallel splits. Each task counts the lines in its own splits, and only those counts
    are shuffled to compute each split's starting line number, so no file has to pass through a single task.

    `uploads` must still be in its original read order. To filter files with a join, pass that filter as `only`.
    """
    split_keys = ["source_file", "part_name", "split_start"]
    # Cache to keep row positions stable, since they depend on how splits are assigned to tasks.
    with cached(
        only(project(uploads, "*", position="monotonically_increasing_id()"))
    ) as text_df:
        split_stats_df = aggregate(
            text_df, split_keys, first_position="min(position)", line_count="count(*)"
        )
        preceding_line_count = exclusive_running_total(
            "line_count", ["source_file"], "part_name, split_start"
        )
        with cached(
            project(
                split_stats_df,
                *split_keys,
                shift=f"{preceding_line_count} - first_position + 1",
            )
        ) as offsets_df:
            # Materialize the offsets so Spark knows their size and can broadcast them instead of shuffling the text.
            offsets_df.count()
            lines_df = lookup_join(text_df, offsets_df, split_keys)
            yield lines_df.selectExpr(
                "source_file", "position + shift AS line_no", "arrived_at", "raw_line"
            )


def _file_metadata_columns(spark: SparkSession, landing_dir: str) -> dict[str, str]:
    """Return SQL expressions for the upload's path relative to `landing_dir` and its modification time.

    Filters on these columns prune entire files.
    """
    root = Folder(spark, landing_dir).absolute_path().rstrip("/")
    path_expr = "url_decode(replace(regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"
    return {
        "source_file": f"regexp_replace(substr({path_expr}, {len(root) + 2}), r'(\\.csv[^/]*)/part-[^/]*$', '$1')",
        "arrived_at": to_utc("_metadata.file_modification_time"),
    }
