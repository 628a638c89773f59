"""Tests for the CLI workflow described in the README, using synthetic uploads."""

import gzip

import pytest

from foyer.cli import STREAMS, main
from foyer.operators.governance import ENGINEER
from foyer.plans import names
from foyer.queries.catalog import JOBS
from foyer.sources.schemas import QUARANTINE_FIXES
from tests.support.checks import values
from tests.support.rows import (
    CSV_HEADER,
    make_raw_csv_line,
    write_landing_csv,
    write_parquet,
)


@pytest.fixture
def foyer(capsys):
    def run_cli(*args) -> str:
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_lists_all_jobs_and_streams_with_descriptions(foyer):
    descriptions = dict(
        line.split(maxsplit=1)
        for line in foyer("jobs").splitlines()
        if line.startswith(" ")
    )
    assert descriptions.keys() == JOBS.keys() | STREAMS.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_end_to_end_from_ingestion_to_sql(foyer, warehouse, messy_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_args = ["--warehouse", warehouse.root]
    as_of_args = ["--as-of", "2025-03-31"]
    write_landing_csv(
        landing_dir / "2025/03/a.csv",
        [
            make_raw_csv_line(total_amount="100"),
            make_raw_csv_line(booking_id="B2", total_amount="twenty"),
        ],
    )
    assert "BAD_NUMBER" in foyer("check-files", landing_dir)
    assert "100.00" in foyer(
        "build", landing_dir, "--inputs", messy_dir, *warehouse_args, *as_of_args
    )
    assert "BAD_NUMBER" in foyer(
        "sql", "SELECT * FROM quarantine_top_errors", *warehouse_args
    )

    (landing_dir / "b.csv.gz").write_bytes(
        gzip.compress(
            f"{CSV_HEADER}\n{make_raw_csv_line(booking_id='B3', total_amount='3')}".encode()
        )
    )
    foyer(
        "stream", "files", landing_dir, "--suffixes", ".csv", ".csv.gz", *warehouse_args
    )
    fix = {
        "fix_id": 1,
        "quarantine_id": 3,
        "column_name": "total_amount",
        "new_value": "20",
    }
    write_parquet(
        tmp_path / "quarantine_fixes.parquet",
        QUARANTINE_FIXES,
        [fix | {"submitted_at": "2025-04-01"}],
    )
    foyer("remediate", "--inputs", tmp_path, *warehouse_args)
    assert foyer("folders", *warehouse_args).count(f"/{names.RAW}/") == 1

    metrics_expr = "concat_ws(' ', lifetime_revenue, total_bookings, customer_status, loyalty_tier(0, 5))"
    statement = f"SELECT {metrics_expr} FROM customer_metrics"
    assert "123.00 3 Active Silver" in foyer(
        "sql", statement, *warehouse_args, "--role", ENGINEER
    )
    foyer("refresh", *warehouse_args, "--as-of", "2025-04-30")
    assert " 3 At Risk Silver" in foyer(
        "sql", statement, *warehouse_args
    ) and "123.00" not in foyer("sql", statement, *warehouse_args)
