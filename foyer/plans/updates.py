"""Incremental updates that apply a raw table change to each derived table without a full rebuild.

Most tables recompute the old and new keys of every changed row, using the same function as their full build.
This keeps maxima, lists and distinct counts exact after deletes. Only the partitions containing those keys are read
and rewritten. Venue and title totals, which nearly every batch affects, are updated in `subtotals` instead.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from foyer.functions.text import clean_id
from foyer.operators.changes import Delta
from foyer.operators.dimensions.history import VERSION_KEY
from foyer.operators.facts.bookings import (
    clean_bookings,
    with_dimension_keys,
    with_venue_key,
)
from foyer.operators.facts.subscriptions import PASS_HOLDER_KEY
from foyer.operators.frames import aggregate, assign
from foyer.operators.joins import lookup_join, semi_join
from foyer.operators.marts import cohorts, movies, trends
from foyer.operators.marts.corrections import apply_totals_delta, compute_totals_delta
from foyer.operators.marts.venues import (
    VENUE_DAY_KEY,
    VENUE_DAY_INPUTS,
    recompute_venue_days,
)
from foyer.operators.quality import find_key_violations, require_none
from foyer.plans.extracts import (
    BY_BOOKING,
    BY_CUSTOMER,
    BY_DAY,
    BY_PASS,
    BY_TITLE,
    BY_VENUE,
    Extract,
)
from foyer.plans.names import (
    BOOKING_ROWS,
    CALENDAR,
    CUSTOMERS,
    FACTS,
    MOVIES,
    RAW,
    SUBSCRIPTIONS,
    VENUE_ACTIVITY,
    VENUES,
)
from foyer.sources.warehouse import (
    REFRESHED_AT,
    Snapshot,
    Transaction,
    with_write_timestamp,
)

# Builds a table's rows from the inputs passed by name. All other inputs are read in full from the warehouse.
BuildFunction = Callable[[Mapping[str, DataFrame]], DataFrame]

# The venue dimension stores ids as received, while bookings join to it on their trimmed venue id.
_TRIMMED_VENUE_KEY = {"venue_id": "trim(venue_id)"}


class ChangeContext(NamedTuple):
    """A delta, the warehouse state before and after it, and the affected keys in each extract."""

    delta: Delta
    before: Snapshot
    now: Transaction
    touched: Mapping[Extract, DataFrame]

    def bookings(self, extract: Extract, keys: DataFrame | None = None) -> DataFrame:
        """Return the raw rows for `keys`, which default to the affected keys."""
        return extract.rows_of(
            self.now, self.touched[extract] if keys is None else keys
        )

    def replaced(self, extract: Extract) -> DataFrame:
        """Return the before images of the changed rows."""
        partitions = self.before.partitions_of(extract.name, self.delta.row_ids)
        return self.delta.replaced.members(extract.read(self.before, partitions))

    def facts(self, extract: Extract, keys: DataFrame | None = None) -> DataFrame:
        """Return the rows from `bookings` as cleaned facts without dimension keys."""
        return clean_bookings(self.bookings(extract, keys))

    def widened(self, extract: Extract, *extra_facts: DataFrame) -> DataFrame:
        """Return the union of the affected keys and the keys in `extra_facts`, excluding nulls."""
        keys = self.touched[extract]
        for df in extra_facts:
            keys = keys.union(df.select(extract.key))
        return self.now.hold_keys(keys.dropna())


def customers(changes: ChangeContext, table: str, build: BuildFunction) -> None:
    """Upsert new and changed customers, including all their versions, in a single write."""
    updated_df = changes.now.hold(
        with_write_timestamp(build({RAW: changes.bookings(BY_CUSTOMER)}))
    )
    require_none(
        find_key_violations(updated_df, VERSION_KEY),
        "A customer has a version number twice",
    )
    changes.now.upsert(table, updated_df, changes.touched[BY_CUSTOMER])


def venue_performance(changes: ChangeContext, table: str, build: BuildFunction) -> None:
    """Rejoin the affected venues to their activity, matching on the trimmed venue id."""
    transaction = changes.now
    venue_ids = changes.touched[BY_VENUE].toDF("venue_id")
    inputs = {
        name: transaction.rows_of(name, venue_ids, **_TRIMMED_VENUE_KEY).drop(
            REFRESHED_AT
        )
        for name in (VENUES, VENUE_ACTIVITY)
    }
    transaction.upsert(
        table, with_write_timestamp(build(inputs)), venue_ids, **_TRIMMED_VENUE_KEY
    )


def booking_facts(changes: ChangeContext, table: str, _: BuildFunction) -> None:
    """Replace the changed rows, and redo the venue key lookup for other rows whose venue was added or removed."""
    transaction = changes.now
    delta = changes.delta
    changed_venue_ids = _find_added_or_removed_venues(changes)
    updated_df = _join_dimension_keys(transaction, clean_bookings(delta.rows))
    stale_row_ids = transaction.hold_keys(
        delta.replaced.others(
            BY_VENUE.rows_of(changes.before, changed_venue_ids)
        ).select("row_id")
    )
    if not stale_row_ids.isEmpty():
        stale_facts = transaction.rows_of(table, stale_row_ids).drop(
            "venue_id", "venue_key", REFRESHED_AT
        )
        venue_dim = transaction.rows_of(
            VENUES, changed_venue_ids.toDF("venue_id")
        ).hint("merge")
        updated_df = updated_df.unionByName(with_venue_key(stale_facts, venue_dim))
        row_ids = delta.row_ids.union(stale_row_ids)
        delta = Delta(row_ids, updated_df, transaction.hold_bits(row_ids, "row_id"))
    transaction.apply(table, delta._replace(rows=with_write_timestamp(updated_df)))


def subscriptions(changes: ChangeContext, table: str, build: BuildFunction) -> None:
    """Recompute the passes referenced by the before or after image of a changed row."""
    updated_df = build({BOOKING_ROWS: changes.facts(BY_PASS)})
    changes.now.upsert(
        table,
        with_write_timestamp(updated_df),
        changes.touched[BY_PASS].toDF("subscription_id"),
    )


def redemptions(changes: ChangeContext, table: str, build: BuildFunction) -> None:
    """Recompute redemptions for the affected passes.

    These are the changed passes, all passes of customers who gained or lost one, and passes used at a venue that was
    added or removed.
    """
    transaction = changes.now
    changed_pass_ids = changes.touched[BY_PASS].toDF("subscription_id")
    subscription_images = [
        snapshot.rows_of(SUBSCRIPTIONS, changed_pass_ids)
        for snapshot in (changes.before, transaction)
    ]
    changed_holder_facts = changes.facts(
        BY_CUSTOMER,
        _get_customer_ids(
            transaction, _symmetric_difference(*subscription_images, PASS_HOLDER_KEY)
        ),
    )
    pass_ids = changes.widened(
        BY_PASS,
        changed_holder_facts,
        changes.facts(BY_VENUE, _find_added_or_removed_venues(changes)),
    )
    facts = changes.facts(BY_PASS, pass_ids)
    # A holder's purchases are counted across all their passes.
    holder_pass_ids = (
        changes.facts(BY_CUSTOMER, _get_customer_ids(transaction, facts))
        .select(BY_PASS.key)
        .union(pass_ids)
    )
    holder_subscriptions = transaction.rows_of(
        SUBSCRIPTIONS,
        transaction.hold_keys(holder_pass_ids.dropna().toDF("subscription_id")),
    )
    updated_df = build(
        {
            FACTS: _join_dimension_keys(transaction, facts),
            SUBSCRIPTIONS: holder_subscriptions,
        }
    )
    transaction.upsert(
        table, with_write_timestamp(updated_df), pass_ids.toDF("subscription_id")
    )


def customer_metrics(changes: ChangeContext, table: str, build: BuildFunction) -> None:
    """Recompute metrics for the customers referenced by the before or after image of a changed row."""
    customer_ids = changes.touched[BY_CUSTOMER]
    updated_df = build(
        {
            BOOKING_ROWS: changes.facts(BY_CUSTOMER),
            CUSTOMERS: changes.now.rows_of(CUSTOMERS, customer_ids),
        }
    )
    changes.now.upsert(table, with_write_timestamp(updated_df), customer_ids)


def day_totals(changes: ChangeContext, table: str, build: BuildFunction) -> None:
    """Recompute the daily totals for the affected dates."""
    changes.now.upsert(
        table,
        with_write_timestamp(build({BOOKING_ROWS: changes.facts(BY_DAY)})),
        changes.touched[BY_DAY],
    )


def daily_series(changes: ChangeContext, table: str, build: BuildFunction) -> None:
    """Rebuild the series by joining the daily totals to the calendar. Both have only one row per day."""
    changes.now.replace(table, with_write_timestamp(build({})))


def venue_days(changes: ChangeContext, table: str, _: BuildFunction) -> None:
    """Re-aggregate the affected venue-days, and roll up those venues' other days from their stored totals."""
    changed_keys = (
        changes.replaced(BY_DAY)
        .select(*VENUE_DAY_KEY)
        .union(changes.delta.rows.select(*VENUE_DAY_KEY))
    )
    affected_keys = changes.now.hold(
        assign(changed_keys, venue_id=clean_id("venue_id")).distinct()
    )
    update_venue_days(changes.now, table, changes.facts(BY_DAY), affected_keys)


def update_venue_days(
    transaction: Transaction, table: str, facts: DataFrame, affected_keys: DataFrame
) -> None:
    """Update a stored venue time series for the venue-days in `affected_keys`. `facts` must contain all their rows."""
    # There are about as many venue-days as rows, so broadcast only a Bloom filter of the keys.
    venue_ids = transaction.hold_keys(affected_keys.select("venue_id"))
    key_filter = transaction.hold_sieve(
        affected_keys.selectExpr("venue_id AS booked_venue_id", "booking_date")
    )
    affected_keys = affected_keys.hint("shuffle_hash")
    affected_facts = semi_join(
        key_filter.members(facts),
        affected_keys,
        VENUE_DAY_KEY,
        venue_id="booked_venue_id",
    )
    affected_facts = transaction.hold(affected_facts.select(*VENUE_DAY_INPUTS))
    transaction.upsert(
        table,
        with_write_timestamp(
            recompute_venue_days(
                transaction.rows_of(table, venue_ids), affected_facts, affected_keys
            )
        ),
        venue_ids,
    )


def movie_analytics(changes: ChangeContext, table: str, build: BuildFunction) -> None:
    """Recompute the titles of changed rows and titles booked by customers whose gender, age group or city changed."""
    transaction = changes.now
    changed_customer_ids = _find_changed_customers(changes, movies.AUDIENCE_COLUMNS)
    affected_titles = changes.widened(
        BY_TITLE, changes.facts(BY_CUSTOMER, changed_customer_ids)
    )
    facts = changes.facts(BY_TITLE, affected_titles)
    customer_dim = transaction.read(
        CUSTOMERS, transaction.partitions_of(CUSTOMERS, facts)
    )
    updated_df = build(
        {
            BOOKING_ROWS: facts,
            MOVIES: transaction.rows_of(MOVIES, affected_titles),
            CUSTOMERS: customer_dim,
        }
    )
    transaction.upsert(table, with_write_timestamp(updated_df), affected_titles)


def pass_performance(changes: ChangeContext, table: str, build: BuildFunction) -> None:
    """Recompute all passes of the changed customers, since their name or city may have changed."""
    transaction = changes.now
    pass_ids = changes.widened(BY_PASS, changes.facts(BY_CUSTOMER))
    facts = changes.facts(BY_PASS, pass_ids)
    subscription_ids = pass_ids.toDF("subscription_id")
    holders = transaction.rows_of(CUSTOMERS, _get_customer_ids(transaction, facts))
    updated_df = build(
        {
            BOOKING_ROWS: facts,
            SUBSCRIPTIONS: transaction.rows_of(SUBSCRIPTIONS, subscription_ids),
            CUSTOMERS: holders,
        }
    )
    transaction.upsert(table, with_write_timestamp(updated_df), subscription_ids)


def cohort_cells(changes: ChangeContext, table: str, _: BuildFunction) -> None:
    """Apply the affected customers' delta to the retention mart. The mart is small, so it is fully overwritten."""
    customer_ids = _find_affected_customers(changes)
    before, after = (
        cohorts.aggregate_cohort_totals(_read_customer_facts(snapshot, customer_ids))
        for snapshot in (changes.before, changes.now)
    )
    totals = apply_totals_delta(
        changes.now.read(table),
        compute_totals_delta(before, after, cohorts.TOTALS),
        cohorts.TOTALS,
    )
    changes.now.replace(table, with_write_timestamp(cohorts.with_cohort_rates(totals)))


def trend_cells(changes: ChangeContext, table: str, _: BuildFunction) -> None:
    """Apply the delta from the affected customer-days to the cells of the marketing mart.

    Bloom filter false positives are harmless: extra rows contribute equally before and after the change, and extra
    cells keep their totals.
    """
    transaction = changes.now
    customer_days = _find_affected_customer_days(changes)
    customer_ids = _get_customer_ids(transaction, customer_days)
    customer_day_filter = transaction.hold_sieve(customer_days)

    def compute_totals(snapshot: Snapshot) -> DataFrame:
        facts = clean_bookings(
            BY_CUSTOMER.read(
                snapshot, snapshot.partitions_of(BY_CUSTOMER.name, customer_ids)
            )
        )
        customer_dim = snapshot.read(
            CUSTOMERS, snapshot.partitions_of(CUSTOMERS, customer_ids)
        )
        return trends.aggregate_trend_totals(
            customer_day_filter.members(facts), customer_dim.hint("merge")
        )

    totals_delta = transaction.hold(
        compute_totals_delta(
            compute_totals(changes.before), compute_totals(transaction), trends.TOTALS
        )
    )
    cell_filter = transaction.hold_sieve(totals_delta.select(*trends.TOTALS.key))
    partitions = transaction.partitions_of(table, totals_delta)
    totals = apply_totals_delta(
        cell_filter.members(transaction.read(table, partitions)),
        totals_delta,
        trends.TOTALS,
    )
    transaction.amend(
        table,
        partitions,
        with_write_timestamp(
            trends.with_calendar_columns(totals, transaction.read(CALENDAR))
        ),
        keep=cell_filter.others,
    )


def _join_dimension_keys(snapshot: Snapshot, facts: DataFrame) -> DataFrame:
    customer_dim = snapshot.read(CUSTOMERS, snapshot.partitions_of(CUSTOMERS, facts))
    venue_dim = snapshot.read(
        VENUES,
        snapshot.partitions_of(VENUES, facts.selectExpr("booked_venue_id venue_id")),
    )
    calendar = snapshot.read(CALENDAR)
    return with_dimension_keys(
        facts, customer_dim.hint("merge"), venue_dim.hint("merge"), calendar
    )


def _find_added_or_removed_venues(changes: ChangeContext) -> DataFrame:
    """Return the trimmed ids that were added to or removed from the venue dimension."""
    venue_ids = changes.touched[BY_VENUE].toDF("venue_id")
    venue_images = [
        snapshot.rows_of(VENUES, venue_ids)
        for snapshot in (changes.before, changes.now)
    ]
    return changes.now.hold_keys(
        _symmetric_difference(*venue_images, ["venue_id"]).toDF(BY_VENUE.key)
    )


def _find_changed_customers(
    changes: ChangeContext, attributes: Sequence[str]
) -> DataFrame:
    """Return the ids of customers who were added or removed, or whose current version differs in any `attributes`."""
    customer_ids = changes.touched[BY_CUSTOMER]
    customer_images = [
        snapshot.rows_of(CUSTOMERS, customer_ids).filter("is_current")
        for snapshot in (changes.before, changes.now)
    ]
    return _get_customer_ids(
        changes.now,
        _symmetric_difference(*customer_images, ["customer_id", *attributes]),
    )


def _find_affected_customer_days(changes: ChangeContext) -> DataFrame:
    """Return the customer-days of rows that enter or leave a trend cell.

    The same dates are also included for every customer who shares a booking id with those rows.
    """
    transaction = changes.now
    columns = ["booking_id", "customer_id", "booking_date"]
    changed_customer_bookings = changes.bookings(
        BY_CUSTOMER, _find_changed_customers(changes, trends.AUDIENCE)
    )
    row_images = (
        changes.replaced(BY_CUSTOMER),
        changes.delta.rows,
        changed_customer_bookings,
    )
    affected_rows = transaction.hold(
        reduce(
            DataFrame.union, (clean_bookings(df).select(*columns) for df in row_images)
        )
    )
    booking_ids = affected_rows.select("booking_id")
    candidates = transaction.hold_sieve(booking_ids).members(
        BY_BOOKING.read(
            transaction, transaction.partitions_of(BY_BOOKING.name, booking_ids)
        )
    )
    booking_customers = (
        clean_bookings(candidates).select("booking_id", "customer_id").distinct()
    )
    shared_bookings = lookup_join(
        booking_customers,
        affected_rows.drop("customer_id").distinct().hint("merge"),
        ["booking_id"],
        "inner",
    )
    return transaction.hold(
        affected_rows.unionByName(shared_bookings)
        .drop("booking_id")
        .filter("customer_id IS NOT NULL")
    )


def _find_affected_customers(changes: ChangeContext) -> DataFrame:
    """Return the ids of the changed customers and of all customers who share a booking id with them."""
    booking_ids = (
        changes.facts(BY_CUSTOMER)
        .select(BY_BOOKING.key)
        .union(changes.touched[BY_BOOKING])
    )
    distinct_booking_ids = changes.now.hold(booking_ids.distinct()).hint("shuffle_hash")
    return changes.widened(BY_CUSTOMER, changes.facts(BY_BOOKING, distinct_booking_ids))


def _get_customer_ids(transaction: Transaction, df: DataFrame) -> DataFrame:
    return transaction.hold_keys(df.select("customer_id").dropna())


def _read_customer_facts(snapshot: Snapshot, customer_ids: DataFrame) -> DataFrame:
    return clean_bookings(BY_CUSTOMER.rows_of(snapshot, customer_ids)).hint("merge")


def _symmetric_difference(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the values of `columns` found in exactly one input. Each input must be unique on `columns`."""
    combined_df = left_df.select(*columns).union(right_df.select(*columns))
    return (
        aggregate(combined_df, columns, sides="count(*)")
        .filter("sides = 1")
        .drop("sides")
    )
