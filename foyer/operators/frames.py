"""Projections and aggregations written as `name="SQL expression"`."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RowFilter = Callable[[DataFrame], DataFrame]


class DistinctCount(NamedTuple):
    """A `summarize` measure that counts distinct non-null values of `column` in rows matching `where`."""

    column: str
    where: str = "true"


def all_rows(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged, as a no-op row filter."""
    return rows


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each expression as `expr AS name` for a select list."""
    return [f"{expr} AS {name}" for name, expr in expressions.items()]


def project(rows: DataFrame, /, *columns: str, **derived_columns: str) -> DataFrame:
    """Select `columns` ('*' for all), followed by `derived_columns`."""
    return rows.selectExpr(*columns, *alias_expressions(derived_columns))


def assign(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input values."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def update_where(rows: DataFrame, condition: str, /, **columns: str) -> DataFrame:
    """Set columns in rows matching `condition`, like SQL UPDATE. Column types are preserved."""
    dtypes = dict(rows.dtypes)
    update_exprs = {
        name: f"if({condition}, cast({expr} AS {dtypes[name]}), {name})"
        for name, expr in columns.items()
    }
    return assign(rows, **update_exprs)


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by `keys` and compute the measures."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, alias_expressions(measures))
    )


def distinct_counts(
    rows: DataFrame, keys: Sequence[str], column: str, /, **conditions: str
) -> DataFrame:
    """Count the distinct non-null values of `column` per key in the rows matching each condition.

    All counts share one narrow aggregation by (keys, value), which also distributes hot keys across partitions.
    """
    flags = {name: f"bool_or({condition})" for name, condition in conditions.items()}
    distinct_values = aggregate(
        rows.filter(f"{column} IS NOT NULL"), [*keys, column], **flags
    )
    return aggregate(
        distinct_values, keys, **{name: f"count_if({name})" for name in conditions}
    )


def with_distinct_counts(
    totals: DataFrame, rows: DataFrame, keys: Sequence[str], /, **counts: DistinctCount
) -> DataFrame:
    """Add exact distinct counts over `rows` to `totals`, whose keys must be unique and non-null."""
    conditions_by_column: dict[str, dict[str, str]] = defaultdict(dict)
    for name, count in counts.items():
        conditions_by_column[count.column][name] = count.where
    joined = totals
    for column, conditions in conditions_by_column.items():
        joined = joined.join(
            distinct_counts(rows, keys, column, **conditions).hint("merge"),
            list(keys),
            "left",
        )
    return project(
        joined, *totals.columns, **{name: f"coalesce({name}, 0)" for name in counts}
    )


def summarize(
    rows: DataFrame, keys: Sequence[str], /, **measures: str | DistinctCount
) -> DataFrame:
    """Group by non-null `keys` and compute regular aggregates alongside multiple exact distinct counts.

    In a single aggregation, Spark would shuffle each counted value with the buffers of all other measures, and fall
    back to sort-based aggregation if any buffer is a string. Instead, each counted column gets one narrow
    aggregation, and the co-partitioned results join without a shuffle. Each aggregation reads its own columns from
    `rows`, so `rows` should be a scan rather than the result of a large join.
    """
    counts = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, DistinctCount)
    }
    totals = aggregate(
        rows,
        keys,
        **{name: measure for name, measure in measures.items() if name not in counts},
    )
    return with_distinct_counts(totals, rows, keys, **counts).selectExpr(
        *keys, *measures
    )
