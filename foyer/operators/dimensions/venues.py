"""The venue dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foyer.functions.keys import surrogate_key
from foyer.functions.numbers import MONEY_TYPE, RATING_TYPE, cast_to_total_type, ratio
from foyer.functions.text import is_not_blank
from foyer.operators.frames import DistinctCount, aggregate, project
from foyer.operators.summaries import IncrementalSummary, union_sets

COORDINATE_TYPE = "decimal(10,6)"

# Maps each text attribute to its source column.
TEXT_ATTRIBUTES = {
    "venue_name": "venue_name",
    "venue_type": "venue_type",
    "venue_city": "venue_city",
    "venue_state": "venue_state",
    "venue_country": "user_country",
    "pricing_tier": "venue_pricing_tier",
}

# Maps each list attribute to the source column whose distinct values it collects.
LIST_ATTRIBUTES = {
    "seating_sections": "seating_section",
    "venue_categories": "booking_category",
}

# Maps each averaged attribute to its (source column, result type).
MEAN_ATTRIBUTES = {
    "latitude": ("latitude", COORDINATE_TYPE),
    "longitude": ("longitude", COORDINATE_TYPE),
    "venue_rating": ("rating", RATING_TYPE),
    "avg_booking_value": ("total_amount", MONEY_TYPE),
}

# A venue supports a pass benefit if it has applied that discount at least once.
PASS_SUPPORT = {
    "supports_pass_dining": "pass_dining_voucher",
    "supports_pass_movies": "pass_ticket_discount",
    "supports_pass_snacks": "pass_snack_discount",
}

DISTINCT_COUNTS = {
    "total_reviews": DistinctCount("booking_id", "rating IS NOT NULL"),
    "total_bookings": DistinctCount("booking_id"),
    "unique_customers": DistinctCount("user_id"),
}


def dim_venue(bookings: DataFrame) -> DataFrame:
    """Build the venue dimension with one row per raw venue id.

    Ids are not trimmed, so a padded id is a separate venue. Conflicting attribute values resolve to the maximum.
    """
    return VENUE_SUMMARY.of(bookings)


def venue_keys(bookings: DataFrame) -> DataFrame:
    """Return only the ids and surrogate keys of `dim_venue`."""
    return project(
        _filter_venue_bookings(bookings).select("venue_id").distinct(),
        "venue_id",
        venue_key=surrogate_key("venue_id"),
    )


def _filter_venue_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.filter(is_not_blank("venue_id"))


def _compute_subtotals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute partial aggregates per key. Collected sets are bounded by the output string size or screen count."""
    return aggregate(
        rows,
        keys,
        **{name: f"max(trim({column}))" for name, column in TEXT_ATTRIBUTES.items()},
        **{
            name: f"collect_set(trim({column}))"
            for name, column in LIST_ATTRIBUTES.items()
        },
        **{
            f"{column}_{agg_func}": f"{agg_func}({column})"
            for column, _ in MEAN_ATTRIBUTES.values()
            for agg_func in ("sum", "count")
        },
        **{
            name: f"count_if({discount} > 0) > 0"
            for name, discount in PASS_SUPPORT.items()
        },
        venue_capacity="max(venue_capacity)",
        first_booking_date="min(booking_date)",
        last_booking_date="max(booking_date)",
        screens="collect_set(screen_number)",
    )


def _merge_subtotals(subtotals: DataFrame) -> DataFrame:
    return aggregate(
        subtotals,
        ["venue_id"],
        **{name: f"max({name})" for name in TEXT_ATTRIBUTES},
        **{
            name: f"array_join(sort_array({union_sets(name)}), ', ')"
            for name in LIST_ATTRIBUTES
        },
        **{
            name: ratio(
                f"cast(sum({column}_sum) AS decimal(24,6))",
                f"sum({column}_count)",
                result_type,
            )
            for name, (column, result_type) in MEAN_ATTRIBUTES.items()
        },
        **{name: f"bool_or({name})" for name in PASS_SUPPORT},
        venue_capacity="max(venue_capacity)",
        first_booking_date="min(first_booking_date)",
        last_booking_date="max(last_booking_date)",
        total_revenue=cast_to_total_type("sum(total_amount_sum)"),
        total_screens=f"bigint(size({union_sets('screens')}))",
    )


def _with_surrogate_key(venues: DataFrame) -> DataFrame:
    return venues.selectExpr(f"{surrogate_key('venue_id')} AS venue_key", "*")


VENUE_SUMMARY = IncrementalSummary(
    "venue_id",
    _filter_venue_bookings,
    _compute_subtotals,
    _merge_subtotals,
    DISTINCT_COUNTS,
    _with_surrogate_key,
)
