"""Helpers for inspecting and asserting on query results and physical plans."""

import io
import math
import re
import tomllib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date
from decimal import Decimal
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from foyer.sources.inputs import input_path
from foyer.sources.schemas import INPUT_SCHEMAS

# The output schema of each job, which downstream consumers depend on.
RESULT_SCHEMAS = {
    job: " ".join(schema.split())
    for job, schema in tomllib.loads(
        Path(__file__).with_name("result_schemas.toml").read_text()
    ).items()
}


def format_schema(df: DataFrame) -> str:
    """Return the column names and types as a comma-separated string, in schema order."""
    return ", ".join(map(" ".join, df.dtypes))


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect the given columns as sorted tuples (scalars for a single column), with dates and decimals as strings."""
    selected_df = df.selectExpr(*columns)
    sorted_rows = sorted(
        selected_df.collect(),
        key=lambda row: [(value is not None, value) for value in row],
    )
    normalized_rows = [
        tuple(
            str(value) if isinstance(value, date | Decimal) else value for value in row
        )
        for row in sorted_rows
    ]
    return (
        normalized_rows
        if len(selected_df.columns) > 1
        else [value for (value,) in normalized_rows]
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(input_path(data_dir, table)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert rows match on the columns of `expected`, ignoring order but counting duplicates. Floats use a tolerance."""
    expected_table = expected if isinstance(expected, pa.Table) else expected.toArrow()
    actual_table = actual.select(*expected_table.column_names).toArrow()
    float_columns = [
        field.name
        for field in expected_table.schema
        if pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict[str, Any]]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [
                str(row[name]) for name in row if name not in float_columns
            ],
        )

    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for row, expected_row in zip(sort_rows(actual_table), sort_rows(expected_table)):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected): {mismatches} in {row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the full formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_operator_subtrees(plan: str, operator: str) -> str:
    """Return the details of every plan node named `operator` and all of its descendants."""
    tree, *details = plan.split("\n\n")
    node_ids, root_depth = set(), None
    for indent, name, node_id in re.findall(
        r"^([ :+*-]*)(\w+).*\((\d+)\)$", tree, re.MULTILINE
    ):
        if root_depth is None or len(indent) <= root_depth:
            root_depth = len(indent) if name == operator else None
        if root_depth is not None:
            node_ids.add(f"({node_id})")
    return "\n\n".join(
        node for node in details if node.strip().partition(" ")[0] in node_ids
    )


def get_shuffled_columns(plan: str) -> list[set[str]]:
    """Return the input column names of each shuffle (Exchange node) in a plan."""
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"^\(\d+\) Exchange\n(Input .*)", plan, re.MULTILINE)
    ]


@contextmanager
def noted_writes() -> Iterator[dict[str, str]]:
    """Capture the physical plan of every Parquet write in the context, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan(writer: DataFrameWriter, path: str, **options: Any) -> None:
        plans[path] = writer._spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", capture_plan):
        yield plans


@contextmanager
def settings(changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    conf = SparkSession.active().conf
    original_values = {key: conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


@contextmanager
def unreadable(folders: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in `folders` so that any scan of them fails."""
    original_contents = {
        file: file.read_bytes()
        for folder in folders
        for file in Path(folder).glob("*.parquet")
    }
    assert original_contents
    try:
        for file, content in original_contents.items():
            file.write_bytes(bytes(len(content)))
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, abs_tol=1e-9)
    return actual == expected
