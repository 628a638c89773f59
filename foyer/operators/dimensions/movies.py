"""The movie dimension."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foyer.functions.categories import CINEMA_CATEGORIES
from foyer.functions.keys import surrogate_key
from foyer.functions.numbers import cast_to_total_type, ratio
from foyer.functions.text import is_not_blank, is_in
from foyer.operators.frames import DistinctCount, aggregate, project
from foyer.operators.summaries import IncrementalSummary

# Maps each text attribute to its source column.
TEXT_ATTRIBUTES = {
    "genre": "genre",
    "event_language": "event_language",
    "certification": "certification",
    "primary_venue_id": "venue_id",
    "primary_venue_name": "venue_name",
    "primary_venue_city": "venue_city",
    "ticket_type_sample": "ticket_type",
}

DISTINCT_COUNTS = {"total_bookings": DistinctCount("booking_id")}


def dim_movie(bookings: DataFrame) -> DataFrame:
    """Build the movie dimension with one row per cinema title. Conflicting attribute values resolve to the maximum."""
    return MOVIE_SUMMARY.of(bookings)


def _filter_movie_bookings(bookings: DataFrame) -> DataFrame:
    movie_bookings = bookings.filter(
        f"{is_in('trim(booking_category)', CINEMA_CATEGORIES)} AND {is_not_blank('event_name')}"
    )
    return project(movie_bookings, "*", movie_title="trim(event_name)")


def _compute_subtotals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(
        rows,
        keys,
        **{name: f"max(trim({source}))" for name, source in TEXT_ATTRIBUTES.items()},
        duration_minutes="max(duration_minutes)",
        first_booking_date="min(booking_date)",
        last_booking_date="max(booking_date)",
        revenue="sum(total_amount)",
    )


def _merge_subtotals(subtotals: DataFrame) -> DataFrame:
    return aggregate(
        subtotals,
        ["movie_title"],
        **{name: f"max({name})" for name in TEXT_ATTRIBUTES},
        duration_minutes="max(duration_minutes)",
        first_booking_date="min(first_booking_date)",
        last_booking_date="max(last_booking_date)",
        total_revenue=cast_to_total_type("sum(revenue)"),
    )


def _with_key_and_mean(movies: DataFrame) -> DataFrame:
    return project(
        movies,
        f"{surrogate_key('movie_title')} AS movie_key",
        "movie_title AS movie_id",
        "*",
        avg_revenue_per_booking=ratio("total_revenue", "total_bookings"),
    )


MOVIE_SUMMARY = IncrementalSummary(
    "movie_title",
    _filter_movie_bookings,
    _compute_subtotals,
    _merge_subtotals,
    DISTINCT_COUNTS,
    _with_key_and_mean,
)
