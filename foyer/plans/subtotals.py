"""Incrementally update a venue or title summary without rescanning the full history of a hot key.

Each summary has two state tables, both partitioned by the id ranges of the source extract. The subtotals table holds
partial aggregates per key and range. A change recomputes the affected subtotals, so maxima and lists stay exact after
deletes. The pairs table holds reference counts per (key, counted value) pair: a distinct count changes only when a
pair gains its first row or loses its last. Pairs are initially written with one entry per row to avoid a shuffle.
Only a pair's sum across all ranges matters, so deltas for range `r` are accumulated separately under `~r`, leaving
the initial entries untouched.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from foyer.functions.text import quoted
from foyer.operators.frames import RowFilter, aggregate, all_rows, assign, project
from foyer.operators.joins import filter_by_hash
from foyer.operators.summaries import IncrementalSummary
from foyer.plans.extracts import Extract
from foyer.plans.parallel import run_in_parallel
from foyer.plans.updates import BuildFunction, ChangeContext
from foyer.sources.warehouse import (
    ID_RANGE,
    Snapshot,
    Transaction,
    with_write_timestamp,
)


def subtotal_table_names(table: str) -> tuple[str, str]:
    """Return the names of a summary's subtotals table and pairs table."""
    return f"{table}_subtotals", f"{table}_pairs"


class SummaryUpdater(NamedTuple):
    """Incremental updater for the `summary` of an `extract`, with `prepare` applied to the raw rows first."""

    summary: IncrementalSummary
    extract: Extract
    prepare: RowFilter = all_rows

    def __call__(self, changes: ChangeContext, table: str, _: BuildFunction) -> None:
        """Apply a change to the subtotals and pair counts, then roll up the affected keys."""
        before = changes.before
        transaction = changes.now
        row_ids = changes.delta.row_ids
        summary, (subtotals_table, pairs_table) = self.summary, subtotal_table_names(
            table
        )
        old_df, new_df = (
            self._rows(transaction, df)
            for df in (changes.replaced(self.extract), changes.delta.rows)
        )
        weighted_pairs = self._pairs(old_df, weight=-1).union(
            self._pairs(new_df, weight=1)
        )
        subtotal_keys, pair_deltas = run_in_parallel(
            transaction.spark,
            lambda: transaction.hold_keys(
                old_df.select(*self._cell).union(new_df.select(*self._cell))
            ),
            lambda: transaction.hold(
                self._add_up(assign(weighted_pairs, **{ID_RANGE: f"~{ID_RANGE}"}))
            ),
        )
        # Each row yields several pairs, so use a Bloom filter. False positives re-aggregate to their existing counts.
        changed_pairs = pair_deltas.select(*self._pair)
        pair_filter = transaction.hold_sieve(changed_pairs)

        def update_pairs() -> None:
            partitions = before.partitions_of(pairs_table, pair_deltas)
            pair_counts = self._add_up(
                pair_filter.members(before.read(pairs_table, partitions)).union(
                    pair_deltas
                )
            )
            transaction.amend(
                pairs_table, partitions, pair_counts, keep=pair_filter.others
            )

        def update_summary() -> None:
            range_rows = self._rows(
                transaction,
                self.extract.read(
                    transaction, transaction.partitions_of(self.extract.name, row_ids)
                ),
            )
            affected_rows = filter_by_hash(range_rows, subtotal_keys, "left_semi")
            transaction.upsert(
                subtotals_table,
                summary.subtotal(affected_rows, self._cell),
                subtotal_keys,
            )
            keys = subtotal_keys.select(summary.key)
            stored_pairs = pair_filter.members(
                before.read(
                    pairs_table, before.partitions_of(pairs_table, changed_pairs)
                )
            )
            distinct_counts = self._counts(
                before.rows_of(table, keys), stored_pairs, pair_deltas
            ).hint("merge")
            totals = summary.roll_up(transaction.rows_of(subtotals_table, keys)).join(
                distinct_counts, summary.key, "left"
            )
            transaction.upsert(
                table,
                with_write_timestamp(
                    summary.finish(totals.fillna(0, list(summary.counts)))
                ),
                keys,
            )

        run_in_parallel(transaction.spark, update_pairs, update_summary)

    def create(self, transaction: Transaction, table: str) -> None:
        """Build both state tables from the stored extract, unless the subtotals exist with the expected schema."""
        subtotals_table, pairs_table = subtotal_table_names(table)
        schema_df = self.summary.subtotal(
            self._rows(transaction, self.extract.read(transaction, [])), self._cell
        )
        if subtotals_table not in transaction.tables or transaction.tables[
            subtotals_table
        ].columns != dict(schema_df.dtypes):
            source_df = self._rows(transaction, self.extract.read(transaction))
            transaction.replace(
                subtotals_table,
                self.summary.subtotal(source_df, self._cell),
                [ID_RANGE, self.summary.key],
            )
            transaction.replace(
                pairs_table,
                self._pairs(source_df, weight=1),
                [ID_RANGE, "value"],
                scanned=True,
            )

    @property
    def _cell(self) -> list[str]:
        # Strings use sort-based aggregation, which is fastest with a high-cardinality column first.
        return [self.summary.key, ID_RANGE]

    @property
    def _pair(self) -> list[str]:
        return [self.summary.key, "measure", "value"]

    def _rows(self, snapshot: Snapshot, bookings: DataFrame) -> DataFrame:
        id_range = snapshot.tables[self.extract.name].layout["row_id"]
        return project(
            self.summary.relevant(self.prepare(bookings)), "*", **{ID_RANGE: id_range}
        )

    def _pairs(self, df: DataFrame, weight: int) -> DataFrame:
        stack_args = [
            f"{quoted(name)}, if({count.where}, string({count.column}), NULL)"
            for name, count in self.summary.counts.items()
        ]
        stack_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (measure, value)"
        )
        pairs = project(
            df, ID_RANGE, self.summary.key, stack_expr, row_count=f"bigint({weight})"
        )
        return pairs.filter("value IS NOT NULL")

    def _add_up(self, pairs: DataFrame) -> DataFrame:
        return aggregate(
            pairs, [ID_RANGE, *self._pair], row_count="sum(row_count)"
        ).filter("row_count != 0")

    def _counts(
        self, stored_counts: DataFrame, stored_pairs: DataFrame, pair_deltas: DataFrame
    ) -> DataFrame:
        """Apply `pair_deltas` to the stored distinct counts. `stored_pairs` must cover those pairs in all ranges."""
        key = self.summary.key
        measures = list(self.summary.counts)
        combined_pairs = project(stored_pairs, "*", earlier="row_count").union(
            project(pair_deltas, "*", earlier="0")
        )
        count_deltas = aggregate(
            combined_pairs,
            self._pair,
            step="int(sum(row_count) > 0) - int(sum(earlier) > 0)",
        )
        pivoted_deltas = project(
            count_deltas,
            key,
            **{name: f"if(measure = {quoted(name)}, step, 0)" for name in measures},
        )
        combined_counts = stored_counts.select(key, *measures).union(pivoted_deltas)
        return aggregate(
            combined_counts, [key], **{name: f"sum({name})" for name in measures}
        )
