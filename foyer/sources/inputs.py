"""Read the input tables, each a Parquet file or folder named `<table>.parquet`, with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from foyer.sources.schemas import INPUT_SCHEMAS

# By default, a file stream ignores files more than a week older than its newest file. Raise maxFileAge so that
# backfilled files that keep their original modification times are still loaded.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def input_path(data_dir: str, table: str) -> str:
    """Return the Parquet path for `table` under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def stream_input(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Stream Parquet files from `source_dir` and its subfolders, using the declared schema of `table`."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table])
        .options(**FILE_STREAM_OPTIONS)
        .parquet(source_dir)
    )
