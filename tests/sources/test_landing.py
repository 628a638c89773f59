"""Tests for reading landing zone files as numbered lines."""

import gzip
import os

from foyer.sources.landing import numbered_lines, read_uploads
from tests.support.checks import settings, values


def test_line_numbers_are_stable_across_input_splits_and_cache_loss(spark, tmp_path):
    raw_lines = [f"line {line_no}" * (line_no % 4) for line_no in range(1, 2001)]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(raw_lines) + "\n")

    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    ):
        uploads_df = read_uploads(spark, str(tmp_path))
        assert uploads_df.select("split_start").distinct().count() > 5
        with numbered_lines(uploads_df) as lines_df:
            # Simulate losing every executor along with its cached blocks.
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist(True)
            assert values(lines_df, "source_file", "line_no", "raw_line") == [
                (name, line_no, line)
                for name in ("a.csv", "b.csv")
                for line_no, line in enumerate(raw_lines, start=1)
            ]


def test_reads_nested_compressed_and_multipart_uploads_with_special_character_paths(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing zone"
    contents = {
        "2025/01/café 100%+.csv": b"head\r\nin\rline\r\n",
        "year=2025/packed.csv.gz": gzip.compress(b"head\nlast"),
        "large.csv/part-0": b"head\n",
        "large.csv/part-1": b"second part\n",
    }
    for name, content in contents.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, (0, 1772937000))

    with numbered_lines(read_uploads(spark, f"{landing_dir}/")) as lines_df:
        assert values(lines_df.filter("line_no > 1"), "source_file", "raw_line") == [
            ("2025/01/café 100%+.csv", "in\rline"),
            ("large.csv", "second part"),
            ("year=2025/packed.csv.gz", "last"),
        ]
        assert set(values(lines_df, "arrived_at")) == {"2026-03-08 02:30:00"}
