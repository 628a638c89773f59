"""Summary tables with one row per key, built by merging partial aggregates over any partitioning of the input."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from foyer.operators.frames import DistinctCount, all_rows, with_distinct_counts


class IncrementalSummary(NamedTuple):
    """Aggregation steps for a summary table, shared by full builds and incremental updates.

    `relevant` filters the input and gives each row a non-null `key`. `subtotal` computes partial aggregates by the
    given columns, and `roll_up` merges them per key. Distinct `counts` are non-additive, so they are computed
    separately. `finish` derives the remaining columns from the merged aggregates and distinct counts.
    """

    key: str
    relevant: Callable[[DataFrame], DataFrame]
    subtotal: Callable[[DataFrame, Sequence[str]], DataFrame]
    roll_up: Callable[[DataFrame], DataFrame]
    counts: Mapping[str, DistinctCount]
    finish: Callable[[DataFrame], DataFrame] = all_rows

    def of(self, df: DataFrame) -> DataFrame:
        """Build the full summary table from `df`."""
        df, key_columns = self.relevant(df), [self.key]
        return self.finish(
            with_distinct_counts(
                self.roll_up(self.subtotal(df, key_columns)),
                df,
                key_columns,
                **self.counts,
            )
        )


def union_sets(column: str) -> str:
    """Return a SQL aggregate that merges the arrays in `column` into one deduplicated array."""
    return f"array_distinct(flatten(collect_list({column})))"
