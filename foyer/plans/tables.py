"""Derived table definitions: the inputs, update strategy and freshness target of each table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from foyer.operators.dimensions.customers import SOURCE_COLUMNS, dim_customer
from foyer.operators.dimensions.history import VERSION_KEY, versioned_customers
from foyer.operators.dimensions.movies import MOVIE_SUMMARY, dim_movie
from foyer.operators.dimensions.venues import VENUE_SUMMARY, dim_venue
from foyer.operators.facts.bookings import clean_bookings, fact_bookings
from foyer.operators.facts.redemptions import fact_benefit_redemption
from foyer.operators.facts.subscriptions import (
    PASS_HOLDER_KEY,
    fact_pass_subscription,
    status_columns,
)
from foyer.operators.marts import (
    cohorts,
    customers,
    daily,
    movies,
    passes,
    trends,
    venues,
)
from foyer.plans import names, updates
from foyer.plans.extracts import (
    BY_BOOKING,
    BY_CUSTOMER,
    BY_DAY,
    BY_PASS,
    BY_TITLE,
    BY_VENUE,
    Extract,
)
from foyer.plans.names import BOOKING_ROWS
from foyer.plans.subtotals import SummaryUpdater
from foyer.sources.warehouse import REFRESHED_AT, Snapshot

# Non-table operator arguments: the reporting date, and the metadata flag that enables customer versioning.
AS_OF, VERSIONED = "as_of", "versioned_customers"


@dataclass(frozen=True)
class DerivedTable:
    """A table built by applying `operator` to the inputs named in `arguments`, and maintained by `update`.

    `extracts` lists the extracts that the update reads. `dated_columns` defines the columns that depend on the
    reporting date in terms of the table's other columns, so changing the date does not rescan the facts. `scanned`
    means that the operator does not shuffle the raw rows, which stay in their scan tasks.
    """

    operator: Callable[..., DataFrame]
    arguments: Sequence[str]
    key: Sequence[str]
    lag_minutes: float
    update: Callable[[updates.ChangeContext, str, updates.BuildFunction], None]
    extracts: Sequence[Extract] = ()
    partition_by: Sequence[str] = ()
    dated_columns: Callable[[date], dict[str, str]] | None = None
    scanned: bool = False

    def build(
        self, snapshot: Snapshot, as_of: date, overrides: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Compute the table's rows, reading any input not in `overrides` from the warehouse.

        Inputs that grow with the bookings, and their aggregates, get a sort-merge join hint. Otherwise Spark would
        estimate them by their compressed size, and concurrent table builds would all broadcast their inputs at once.
        """
        inputs = {
            AS_OF: as_of,
            VERSIONED: snapshot.marks.get(VERSIONED, False),
            **overrides,
        }
        for name in set(self.arguments) - inputs.keys():
            input_df = (
                clean_bookings(snapshot.read(names.RAW))
                if name == BOOKING_ROWS
                else snapshot.read(name)
            )
            inputs[name] = input_df.drop(REFRESHED_AT)
        return self.operator(
            *(
                inputs[name].hint("merge") if _is_large_table(name) else inputs[name]
                for name in self.arguments
            )
        )


def _is_large_table(name: str) -> bool:
    return name in (names.RAW, BOOKING_ROWS) or (
        name in TABLES and bool(TABLES[name].partition_by)
    )


def _build_customer_dimension(bookings: DataFrame, versioned: bool) -> DataFrame:
    return versioned_customers(bookings) if versioned else dim_customer(bookings)


def _define_day_totals_table(
    operator: Callable[..., DataFrame], lag_minutes: int
) -> DerivedTable:
    return DerivedTable(
        operator,
        [BOOKING_ROWS],
        ["booking_date"],
        lag_minutes,
        updates.day_totals,
        [BY_DAY],
    )


def _define_daily_series_table(
    operator: Callable[..., DataFrame], totals_table: str, lag_minutes: int
) -> DerivedTable:
    return DerivedTable(
        operator,
        [totals_table, names.CALENDAR, AS_OF],
        ["booking_date"],
        lag_minutes,
        updates.daily_series,
    )


# Listed in topological order: every table must come after its dependencies.
TABLES = {
    names.CUSTOMERS: DerivedTable(
        _build_customer_dimension,
        [names.RAW, VERSIONED],
        key=VERSION_KEY,
        lag_minutes=5,
        update=updates.customers,
        extracts=[BY_CUSTOMER.only(SOURCE_COLUMNS)],
        partition_by=["customer_id"],
    ),
    names.MOVIES: DerivedTable(
        dim_movie,
        [names.RAW],
        key=["movie_id"],
        lag_minutes=5,
        update=SummaryUpdater(MOVIE_SUMMARY, BY_TITLE),
        extracts=[BY_TITLE],
        partition_by=["movie_title"],
    ),
    names.VENUES: DerivedTable(
        dim_venue,
        [names.RAW],
        key=["venue_id"],
        lag_minutes=5,
        update=SummaryUpdater(VENUE_SUMMARY, BY_VENUE),
        extracts=[BY_VENUE],
        partition_by=["venue_id"],
    ),
    names.FACTS: DerivedTable(
        fact_bookings,
        [names.RAW, names.CUSTOMERS, names.VENUES, names.CALENDAR],
        key=["row_id"],
        lag_minutes=5,
        update=updates.booking_facts,
        extracts=[BY_VENUE],
        partition_by=["row_id", "booking_date"],
        scanned=True,
    ),
    names.SUBSCRIPTIONS: DerivedTable(
        fact_pass_subscription,
        [BOOKING_ROWS, names.PLANS, names.CALENDAR, AS_OF],
        key=PASS_HOLDER_KEY,
        lag_minutes=5,
        update=updates.subscriptions,
        extracts=[BY_PASS],
        partition_by=["subscription_id"],
        dated_columns=status_columns,
    ),
    names.REDEMPTIONS: DerivedTable(
        fact_benefit_redemption,
        [names.FACTS, names.SUBSCRIPTIONS, names.BENEFIT_TYPES],
        key=["row_id", "holder_id"],
        lag_minutes=10,
        update=updates.redemptions,
        extracts=[
            BY_PASS,
            BY_CUSTOMER.only(["booking_id", "user_id", "pass_subscription_id"]),
            BY_VENUE,
        ],
        partition_by=["subscription_id"],
    ),
    names.CUSTOMER_METRICS: DerivedTable(
        customers.customer_metrics,
        [names.CUSTOMERS, BOOKING_ROWS, AS_OF],
        key=["customer_id"],
        lag_minutes=25,
        update=updates.customer_metrics,
        extracts=[BY_CUSTOMER],
        partition_by=["customer_id"],
        dated_columns=customers.recency_columns,
    ),
    names.REVENUE_DAY_TOTALS: _define_day_totals_table(
        daily.revenue_day_totals, lag_minutes=25
    ),
    names.REVENUE_DAILY: _define_daily_series_table(
        daily.revenue_daily, names.REVENUE_DAY_TOTALS, lag_minutes=25
    ),
    names.VENUE_ACTIVITY: DerivedTable(
        venues.ACTIVITY_SUMMARY.of,
        [BOOKING_ROWS],
        key=["venue_id"],
        lag_minutes=25,
        update=SummaryUpdater(venues.ACTIVITY_SUMMARY, BY_VENUE, clean_bookings),
        extracts=[BY_VENUE],
        partition_by=["venue_id"],
    ),
    names.VENUE_PERFORMANCE: DerivedTable(
        venues.with_activity,
        [names.VENUES, names.VENUE_ACTIVITY, AS_OF],
        key=["venue_id"],
        lag_minutes=25,
        update=updates.venue_performance,
        extracts=[BY_VENUE],
        partition_by=["venue_id"],
        dated_columns=venues.recency_columns,
    ),
    names.VENUE_DAYS: DerivedTable(
        venues.venue_daily_metrics,
        [BOOKING_ROWS],
        key=venues.VENUE_DAY_KEY,
        lag_minutes=25,
        update=updates.venue_days,
        extracts=[BY_DAY],
        partition_by=["venue_id"],
    ),
    names.MOVIE_ANALYTICS: DerivedTable(
        movies.movie_analytics,
        [names.MOVIES, BOOKING_ROWS, names.CUSTOMERS],
        key=["movie_title"],
        lag_minutes=25,
        update=updates.movie_analytics,
        extracts=[BY_TITLE, BY_CUSTOMER],
        partition_by=["movie_title"],
    ),
    names.COHORTS: DerivedTable(
        cohorts.customer_cohorts,
        [BOOKING_ROWS],
        key=cohorts.CELL_KEY,
        lag_minutes=25,
        update=updates.cohort_cells,
        extracts=[
            BY_CUSTOMER.only(["booking_id", "user_id", "booking_date", "total_amount"]),
            BY_BOOKING,
        ],
    ),
    names.PASS_PERFORMANCE: DerivedTable(
        passes.pass_performance,
        [
            names.SUBSCRIPTIONS,
            BOOKING_ROWS,
            names.CUSTOMERS,
            names.BENEFIT_TYPES,
            AS_OF,
        ],
        key=PASS_HOLDER_KEY,
        lag_minutes=30,
        update=updates.pass_performance,
        extracts=[BY_PASS, BY_CUSTOMER],
        partition_by=["subscription_id"],
        dated_columns=passes.reporting_date_columns,
    ),
    names.PASS_DAY_TOTALS: _define_day_totals_table(
        daily.pass_day_totals, lag_minutes=30
    ),
    names.PASS_DAILY: _define_daily_series_table(
        daily.pass_daily_kpis, names.PASS_DAY_TOTALS, lag_minutes=30
    ),
    names.BOOKING_TRENDS: DerivedTable(
        trends.booking_trends,
        [BOOKING_ROWS, names.CUSTOMERS, names.CALENDAR],
        key=trends.TOTALS.key,
        lag_minutes=60,
        update=updates.trend_cells,
        extracts=[BY_CUSTOMER, BY_BOOKING],
        partition_by=["booking_date"],
    ),
}

# Intermediate tables only feed their marts; all other tables are served to users.
_INTERMEDIATE_TABLES = (
    names.REVENUE_DAY_TOTALS,
    names.PASS_DAY_TOTALS,
    names.VENUE_ACTIVITY,
)
SERVED_TABLES = tuple(name for name in TABLES if name not in _INTERMEDIATE_TABLES)
