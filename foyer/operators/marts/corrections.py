"""Incrementally update marts grouped by customer attributes, without recomputing their groups.

When a customer's cohort, city or tier changes, all their bookings move to other groups, and the groups affected by
a batch cover nearly every row. To avoid recomputing them, the affected customers' previous contributions are
retracted and their current contributions added. This is also exact for distinct booking counts, because every
customer who shares a booking id with a changed customer is treated as affected.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from foyer.operators.frames import aggregate, project


class AdditiveMeasures(NamedTuple):
    """The grouping key and additive measures of an incrementally updated mart.

    A group is removed when the first column in `counts` reaches 0. `sums` maps each sum column to the column that
    counts its non-null inputs, which distinguishes a zero sum from a null one.
    """

    key: Sequence[str]
    counts: Sequence[str]
    sums: Mapping[str, str]

    @property
    def measures(self) -> list[str]:
        """The names of all additive columns."""
        return [*self.counts, *self.sums, *self.sums.values()]


def compute_totals_delta(
    before: DataFrame, after: DataFrame, spec: AdditiveMeasures
) -> DataFrame:
    """Compute `after` minus `before` for each group, omitting unchanged groups."""
    retractions = project(
        before, *spec.key, **{name: f"-{name}" for name in spec.measures}
    )
    delta = _add_up(after.unionByName(retractions), spec)
    return delta.filter(" OR ".join(f"{name} != 0" for name in spec.measures))


def apply_totals_delta(
    stored_totals: DataFrame, delta: DataFrame, spec: AdditiveMeasures
) -> DataFrame:
    """Add `delta` to `stored_totals` and drop groups that become empty."""
    merged_totals = _add_up(
        stored_totals.selectExpr(*spec.key, *spec.measures).unionByName(delta), spec
    )
    sum_exprs = {
        name: f"if({count_column} > 0, coalesce({name}, 0), NULL)"
        for name, count_column in spec.sums.items()
    }
    non_empty_groups = merged_totals.filter(f"{spec.counts[0]} > 0")
    return project(
        non_empty_groups,
        *spec.key,
        **{name: sum_exprs.get(name, name) for name in spec.measures},
    )


def _add_up(df: DataFrame, spec: AdditiveMeasures) -> DataFrame:
    dtypes = dict(df.dtypes)
    return aggregate(
        df,
        spec.key,
        **{name: f"cast(sum({name}) AS {dtypes[name]})" for name in spec.measures},
    )
