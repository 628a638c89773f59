"""Venue summary and ranking reports."""

from pyspark.sql import DataFrame

from foyer.functions.numbers import RATING_TYPE, mean
from foyer.operators.frames import aggregate
from foyer.operators.ordering import Ranking, top_n, with_ranks
from foyer.sources.scratch import materialize

TOP_VENUE_COLUMNS = """
    venue_id venue_name venue_type venue_city venue_categories total_screens total_bookings supports_pass_dining
    supports_pass_movies
""".split()


def summarize_by_category(venues: DataFrame) -> DataFrame:
    """Count venues per combination of booking categories offered."""
    return aggregate(venues, ["venue_categories"], venue_count="count(*)")


def summarize_by_type(venues: DataFrame) -> DataFrame:
    """Summarize venue count, bookings, average rating and pass benefit support by venue type."""
    return aggregate(
        venues,
        ["venue_type"],
        venues="count(*)",
        total_bookings="sum(total_bookings)",
        avg_rating=mean("venue_rating", RATING_TYPE),
        **{
            f"{benefit}_enabled": f"count_if(supports_pass_{benefit})"
            for benefit in ("dining", "movies", "snacks")
        },
    )


def summarize_by_city(venues: DataFrame) -> DataFrame:
    """Count venues and their bookings per city and state."""
    return aggregate(
        venues,
        ["venue_city", "venue_state"],
        venues="count(*)",
        total_bookings="sum(total_bookings)",
    )


def get_top_venues(venues: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` venues by total bookings."""
    return top_n(
        venues.selectExpr(*TOP_VENUE_COLUMNS), "total_bookings", "venue_id", limit
    )


def get_top_multi_category_venues(venues: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` venues by total bookings among those offering more than one category."""
    projected = venues.select(
        "venue_id", "venue_name", "venue_categories", "total_bookings"
    )
    return top_n(
        projected.filter("contains(venue_categories, ',')"),
        "total_bookings",
        "venue_id",
        limit,
    )


def rank_by_revenue(performance: DataFrame) -> DataFrame:
    """Rank venues by revenue, overall and within each city."""
    return with_ranks(
        materialize(
            performance.select("venue_id", "venue_name", "venue_city", "total_revenue")
        ),
        revenue_rank=Ranking("total_revenue"),
        city_rank=Ranking("total_revenue", within="venue_city"),
    )
