"""Skew-resistant top-N, row numbering and ranking that avoid sorting a whole group in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from foyer.operators.frames import aggregate, project
from foyer.operators.joins import lookup_join

# Rows are sorted in blocks of 2**22 consecutive row IDs. IDs are unique, so a block has at most about 4 million rows.
ROW_BLOCK_BITS = 22

# Values are bucketed for ranking into log-scale bands of width 1/256. About 21,000 bands cover all of decimal(20,2).
BANDS_PER_LOG_UNIT = 256


def over(partition_by: Sequence[str], order_by: str, frame: str = "") -> str:
    """Build a SQL OVER clause."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    return f"OVER ({partition_clause}ORDER BY {order_by} {frame})"


def running_total(value: str, partition_by: Sequence[str], order_by: str) -> str:
    """Return a window expression that sums `value` up to and including the current row."""
    return f"sum({value}) {over(partition_by, order_by, 'ROWS UNBOUNDED PRECEDING')}"


def exclusive_running_total(
    value: str, partition_by: Sequence[str], order_by: str
) -> str:
    """Return a window expression that sums `value` over the preceding rows. `value` must not be null."""
    return f"({running_total(value, partition_by, order_by)} - {value})"


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their row number in `place`.

    Spark applies the limit within each map task before the shuffle (WindowGroupLimit), so even a hot key shuffles
    at most `n` rows per task.
    """
    return project(rows, "*", place=f"row_number() {over(keys, order_by)}").filter(
        f"place <= {n}"
    )


def first_row_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key. Reduces map-side like `min_by`, but still allows column pruning."""
    return top_n_per_key(rows, keys, order_by, 1).drop("place")


def top_n(rows: DataFrame, measure: str, tie_breaker: str, n: int) -> DataFrame:
    """Return the `n` rows with the highest `measure`, with their row number in `place`."""
    top_rows = rows.orderBy(desc(measure), tie_breaker).limit(n)
    return top_rows.selectExpr(
        f"row_number() {over([], f'{measure} DESC, {tie_breaker}')} AS place", "*"
    )


def with_row_number_by_date(
    rows: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per key as column `name`, ordered by `booking_date`, then `row_id`.

    The row number is the key's row count on earlier days, plus its count in earlier blocks of the same day, plus the
    row number within the block. Only counts are shuffled by key alone, and rows are sorted only within a block.
    """
    day_keys = [*keys, "booking_date"]
    block_keys = [*keys, "booking_date", "_block"]
    rows = project(rows, "*", _block=f"shiftright(row_id, {ROW_BLOCK_BITS})")
    block_counts = aggregate(rows, block_keys, size="count(*)")
    day_counts = aggregate(block_counts, day_keys, size="sum(size)")
    offsets = lookup_join(
        project(
            block_counts,
            *block_keys,
            _in_day=exclusive_running_total("size", day_keys, "_block"),
        ),
        project(
            day_counts,
            *day_keys,
            _before_day=exclusive_running_total("size", keys, "booking_date"),
        ),
        day_keys,
    )
    row_number_expr = (
        f"_before_day + _in_day + row_number() {over(block_keys, 'row_id')}"
    )
    return project(
        lookup_join(rows, offsets, block_keys), "*", **{name: row_number_expr}
    ).drop("_block", "_in_day", "_before_day")


class Ranking(NamedTuple):
    """A ranking ordered by the numeric expression `value` and partitioned by `within`. Nulls compare lowest."""

    value: str
    within: str = "NULL"
    greatest_first: bool = True


def with_ranks(rows: DataFrame, **rankings: Ranking) -> DataFrame:
    """Add one column per ranking with SQL RANK semantics: ties share a rank and leave a gap after it.

    Rows are first counted per distinct value. Distinct values are then sorted in parallel within narrow bands, and
    only the band counts need a sequential running total. `rows` must be distinct and should be materialized, because
    it is scanned three times.
    """
    score_structs = ", ".join(
        f"named_struct('_ranking', {index}, '_within', cast({ranking.within} AS string), "
        f"'_score', {'-' if ranking.greatest_first else ''}cast({ranking.value} AS decimal(38,6)))"
        for index, ranking in enumerate(rankings.values())
    )
    scored_rows = rows.selectExpr("*", f"inline(array({score_structs}))")
    ranked = lookup_join(
        scored_rows,
        _rank_distinct_scores(scored_rows, list(rankings.values())),
        ["_ranking", "_within", "_score"],
    )
    rank_exprs = {
        name: f"max(_rank) FILTER (WHERE _ranking = {index})"
        for index, name in enumerate(rankings)
    }
    return aggregate(ranked, rows.columns, **rank_exprs)


def _rank_distinct_scores(
    scored_rows: DataFrame, rankings: Sequence[Ranking]
) -> DataFrame:
    """Compute the rank of each distinct score in ascending order."""
    partition_keys = ["_ranking", "_within"]
    band_keys = ["_ranking", "_within", "band"]
    null_bands = ", ".join(
        "double('inf')" if ranking.greatest_first else "double('-inf')"
        for ranking in rankings
    )
    value_band = f"floor({BANDS_PER_LOG_UNIT} * sign(_score) * log1p(abs(_score)))"
    score_counts = aggregate(scored_rows, [*partition_keys, "_score"], size="count(*)")
    score_counts = project(
        score_counts,
        "*",
        band=f"coalesce(double({value_band}), array({null_bands})[_ranking])",
    )
    band_counts = aggregate(score_counts, band_keys, size="sum(size)")
    offsets = lookup_join(
        project(
            score_counts,
            *band_keys,
            "_score",
            in_band=exclusive_running_total("size", band_keys, "_score"),
        ),
        project(
            band_counts,
            *band_keys,
            before_band=exclusive_running_total("size", partition_keys, "band"),
        ),
        band_keys,
    )
    return project(
        offsets, *partition_keys, "_score", _rank="before_band + in_band + 1"
    )
