"""Build test input rows and DataFrames, using defaults for unspecified columns."""

import csv
import io
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foyer.operators.facts.bookings import clean_bookings
from foyer.sources import schemas

RowValues = dict[str, Any]

CSV_HEADER = ",".join(schemas.BOOKING_FIELDS)
REQUIRED_FIELD_DEFAULTS = {
    "booking_id": "B1",
    "user_id": "U1",
    "venue_id": "V1",
    "booking_date": "2025-03-01",
}

DEFAULT_PASS_PLAN = {
    "pass_plan_key": 1,
    "pass_plan_id": "QUARTERLY",
    "plan_name": "Quarterly",
    "plan_price": 200,
    "validity_days": 90,
    "movie_benefit_limit": 3,
    "movie_min_tickets": 2,
    "dining_benefit_limit": 2,
    "dining_voucher_value": 250,
    "dining_min_bill_amount": 1500,
    "snack_max_discount": 200,
    "snack_min_order": 750,
    "effective_from_date": "2025-01-01",
    "is_current": True,
}
BENEFIT_CATALOGUE = [
    {
        "benefit_type_key": key,
        "benefit_type_id": type_id,
        "benefit_category": category,
        "benefit_name": f"{category} benefit",
        "discount_type": "FLAT_AMOUNT",
        "discount_value": discount_value,
        "min_transaction_value": min_transaction_value,
    }
    for key, type_id, category, discount_value, min_transaction_value in [
        (1, "MOVIE_FREE_TICKET", "Movie", None, None),
        (2, "DINING_VOUCHER_250", "Dining", 250, 1500),
        (3, "SNACK_DISCOUNT_20PCT", "Snack", 20, 750),
    ]
]


def to_arrow(schema: str, rows: Sequence[RowValues]) -> pa.Table:
    """Convert rows to a typed Arrow table. Dates and decimals may be strings; missing values become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    if unknown_columns := {name for row in rows for name in row} - set(
        arrow_schema.names
    ):
        raise KeyError(f"Unknown columns: {unknown_columns}")
    return pa.table(
        [
            _to_arrow_array([row.get(field.name) for row in rows], field.type)
            for field in arrow_schema
        ],
        schema=arrow_schema,
    )


def make_df(schema: str, rows: Sequence[RowValues]) -> DataFrame:
    return SparkSession.active().createDataFrame(to_arrow(schema, rows), schema)


def write_parquet(path: Path, schema: str, rows: Sequence[RowValues]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(schema, rows), path)


def make_raw_row(row_id: int, /, **values: Any) -> RowValues:
    lineage = {
        "row_id": row_id,
        "loaded_at": "2026-05-01 00:00:00",
        "source_file": "old.csv",
    }
    return {**REQUIRED_FIELD_DEFAULTS, "booking_id": f"B{row_id}", **lineage, **values}


def make_change_record(
    batch_no: int, change_id: int, action: str, row: RowValues
) -> RowValues:
    change_metadata = {
        "batch_no": batch_no,
        "change_id": change_id,
        "changed_at": "2026-05-02 00:00:00",
    }
    return {**change_metadata, "change_action": action, "is_update": False, **row}


def bookings(*rows: RowValues) -> DataFrame:
    """Build a raw bookings DataFrame with default row IDs starting at 1."""
    return make_df(
        schemas.BOOKINGS,
        [make_raw_row(row_id, **row) for row_id, row in enumerate(rows, start=1)],
    )


def facts(*rows: RowValues) -> DataFrame:
    return clean_bookings(bookings(*rows))


def plans(**overrides: Any) -> DataFrame:
    return make_df(schemas.PASS_PLANS, [DEFAULT_PASS_PLAN | overrides])


def make_benefit_catalogue() -> DataFrame:
    return make_df(schemas.BENEFIT_TYPES, BENEFIT_CATALOGUE)


def make_raw_csv_line(**raw_values: str) -> str:
    """Build a CSV line from raw field values, without quoting or escaping them."""
    return ",".join(
        (REQUIRED_FIELD_DEFAULTS | raw_values).get(name, "")
        for name in schemas.BOOKING_FIELDS
    )


def to_csv_line(row: RowValues) -> str:
    """Serialize a raw row to a CSV line using the default csv.writer quoting."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row.get(name) for name in schemas.BOOKING_FIELDS
    )
    return buffer.getvalue()


def make_landing_lines(
    source_file: str, lines: Iterable[str], arrived_at: str = "2026-05-01 12:00:00"
) -> list[RowValues]:
    """Build the landing rows for one source file, with the CSV header as line 1."""
    return [
        {
            "source_file": source_file,
            "line_no": line_no,
            "arrived_at": arrived_at,
            "raw_line": raw_line,
        }
        for line_no, raw_line in enumerate([CSV_HEADER, *lines], start=1)
    ]


def write_landing_csv(path: Path, lines: Iterable[str]) -> None:
    """Write a CSV file with a header to a landing directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([CSV_HEADER, *lines]) + "\n", encoding="utf-8")


def _to_arrow_array(values: list[Any], arrow_type: pa.DataType) -> pa.Array:
    if pa.types.is_nested(arrow_type):
        return pa.array(values, arrow_type)
    return pa.array(
        [None if value is None else str(value) for value in values], pa.string()
    ).cast(arrow_type)
