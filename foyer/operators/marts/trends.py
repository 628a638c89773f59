"""The marketing mart and its subtotal cube."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from foyer.functions.categories import BUSINESS_LINE
from foyer.functions.numbers import MONEY_TYPE, cast_to_total_type, ratio
from foyer.operators.dimensions.customers import current_customers
from foyer.operators.frames import aggregate, assign, project
from foyer.operators.joins import lookup_join, semi_join
from foyer.operators.marts.corrections import AdditiveMeasures
from foyer.sources.scratch import materialize

CALENDAR_COLUMNS = (
    "year",
    "month",
    "month_name",
    "week_of_year",
    "day_name",
    "is_weekend",
)
AUDIENCE = ("customer_gender", "age_group", "loyalty_tier", "customer_city")
TOTALS = AdditiveMeasures(
    key=("booking_date", "booking_category", *AUDIENCE),
    counts=("unique_customers", "total_bookings"),
    sums={"total_revenue": "priced_rows", "total_tickets": "ticketed_rows"},
)

# Maps each cube dimension to the bit it sets in the `rolled_up` grouping ID when it is rolled up.
GROUPING_ID_BITS = {
    "booking_month": 16,
    "day_name": 8,
    "booking_category": 4,
    "customer_gender": 2,
    "age_group": 1,
}
BOOKING_DIMENSIONS = ("booking_month", "day_name", "booking_category")
CUSTOMER_DIMENSIONS = ("customer_gender", "age_group")
CELL_KEY = ("rolled_up", *GROUPING_ID_BITS)


def booking_trends(
    facts: DataFrame, customers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate bookings and revenue by day, line of business, gender, age group, loyalty tier and city."""
    return with_calendar_columns(aggregate_trend_totals(facts, customers), calendar)


def aggregate_trend_totals(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute counts and sums grouped by `TOTALS.key`."""
    return aggregate(
        _with_audience(facts, customers),
        TOTALS.key,
        total_bookings="count(DISTINCT booking_id)",
        unique_customers="count(DISTINCT customer_id)",
        total_revenue="sum(total_amount)",
        priced_rows="count(total_amount)",
        total_tickets="sum(quantity)",
        ticketed_rows="count(quantity)",
    )


def with_calendar_columns(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add calendar attributes and derived ratios to the totals. Dates outside the calendar are dropped."""
    return project(
        _join_calendar(totals, calendar),
        "*",
        avg_booking_value=ratio("total_revenue", "priced_rows", MONEY_TYPE),
        bookings_per_customer=ratio("total_bookings", "unique_customers"),
    )


def build_trends_cube(
    facts: DataFrame, customers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build all 32 grouping sets over month, weekday, category, gender and age group, with exact distinct counts.

    A plain CUBE would shuffle every row 96 times. Instead, sums are rolled up from the finest grain. Distinct bookings
    are the row count minus the extra rows of the few duplicate IDs. Because each customer has one gender and age
    group, distinct customers are counted for only 8 grouping sets and then summed to derive the other 24.
    """
    required_columns = [
        *GROUPING_ID_BITS,
        "booking_id",
        "customer_id",
        "total_amount",
        "quantity",
    ]
    bookings = materialize(
        project(
            _join_calendar(_with_audience(facts, customers), calendar),
            *required_columns,
            rolled_up="0",
        )
    )

    base_cells = aggregate(
        bookings,
        CELL_KEY,
        bookings="count(*)",
        revenue="sum(total_amount)",
        tickets="sum(quantity)",
    )
    duplicate_ids = aggregate(bookings, ["booking_id"], size="count(*)").filter(
        "size > 1"
    )
    duplicate_counts = _count_rows_per_cell(
        semi_join(bookings, duplicate_ids, ["booking_id"]),
        "booking_id",
        list(GROUPING_ID_BITS),
    )
    customer_counts = aggregate(
        _count_rows_per_cell(bookings, "customer_id", BOOKING_DIMENSIONS),
        CELL_KEY,
        customers="count(*)",
    )
    partial_aggregates = (
        _expand_grouping_sets(base_cells, list(GROUPING_ID_BITS))
        .unionByName(
            aggregate(duplicate_counts, CELL_KEY, bookings="sum(1 - size)"),
            allowMissingColumns=True,
        )
        .unionByName(
            _expand_grouping_sets(customer_counts, CUSTOMER_DIMENSIONS),
            allowMissingColumns=True,
        )
    )
    return aggregate(
        partial_aggregates,
        CELL_KEY,
        total_bookings="sum(bookings)",
        unique_customers="sum(customers)",
        total_revenue=cast_to_total_type("sum(revenue)"),
        total_tickets="sum(tickets)",
    )


def _with_audience(facts: DataFrame, customers: DataFrame) -> DataFrame:
    customer_facts = facts.filter("customer_id IS NOT NULL")
    enriched = lookup_join(
        customer_facts, current_customers(customers, *AUDIENCE), ["customer_id"]
    )
    return assign(enriched, booking_category=BUSINESS_LINE)


def _join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    # The calendar has one row per day, so it is always small enough to broadcast.
    return df.join(
        broadcast(project(calendar, *CALENDAR_COLUMNS, booking_date="full_date")),
        "booking_date",
    )


def _count_rows_per_cell(
    df: DataFrame, id_column: str, dimensions: Sequence[str]
) -> DataFrame:
    """Count rows per `id_column` value and cube cell for every grouping set over `dimensions`.

    Pre-aggregating to the finest grain bounds the rows of even a hot key by the size of the cube. The grouping sets
    are then expanded and aggregated within each ID's partition, so the expanded rows are never shuffled.
    """
    cells = aggregate(df, [id_column, *CELL_KEY], size="count(*)").repartition(
        id_column
    )
    return aggregate(
        _expand_grouping_sets(cells, dimensions),
        [id_column, *CELL_KEY],
        size="sum(size)",
    )


def _expand_grouping_sets(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each row once per subset of `dimensions`, setting the columns in that subset to null."""
    dimension_mask = sum(GROUPING_ID_BITS[name] for name in dimensions)
    grouping_ids = ", ".join(
        str(bits) for bits in range(dimension_mask + 1) if bits & dimension_mask == bits
    )
    masked_dimensions = {
        name: f"if(left_out & {GROUPING_ID_BITS[name]} = 0, {name}, NULL)"
        for name in dimensions
    }
    expanded = project(cells, "*", left_out=f"explode(array({grouping_ids}))")
    return assign(expanded, rolled_up="rolled_up + left_out", **masked_dimensions).drop(
        "left_out"
    )
