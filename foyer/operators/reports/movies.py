"""Reports on movies and their audiences."""

from pyspark.sql import DataFrame

from foyer.functions.numbers import float_ratio
from foyer.operators.dimensions.customers import current_customers
from foyer.operators.frames import aggregate, project
from foyer.operators.joins import lookup_join
from foyer.operators.marts.movies import IS_SCREENING
from foyer.operators.ordering import Ranking, with_ranks
from foyer.sources.scratch import materialize


def rank_by_popularity(analytics: DataFrame) -> DataFrame:
    """Rank movies by bookings, revenue and rating overall, and by bookings within each genre."""
    return with_ranks(
        materialize(
            analytics.select(
                "movie_title",
                "genre",
                "total_bookings",
                "total_revenue",
                "avg_customer_rating",
            )
        ),
        popularity_rank=Ranking("total_bookings"),
        revenue_rank=Ranking("total_revenue"),
        rating_rank=Ranking("avg_customer_rating"),
        genre_rank=Ranking("total_bookings", within="genre"),
    )


def compute_genre_appeal(
    movies: DataFrame, facts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute each audience segment's share of genre bookings. `appeal_index` > 1 means above its overall share."""
    movie_bookings = facts.filter(f"{IS_SCREENING} AND customer_id IS NOT NULL")
    movie_bookings = lookup_join(
        movie_bookings, movies.select("movie_title", "genre"), ["movie_title"]
    )
    genre_segments = aggregate(
        lookup_join(
            movie_bookings,
            current_customers(customers, "age_group", "customer_gender"),
            ["customer_id"],
        ),
        ["genre", "age_group", "customer_gender"],
        total_bookings="count(DISTINCT booking_id)",
        unique_customers="count(DISTINCT customer_id)",
        total_revenue="sum(total_amount)",
    )
    genre_share = float_ratio(
        "total_bookings", "sum(total_bookings) OVER (PARTITION BY genre)"
    )
    segment_bookings = (
        "sum(total_bookings) OVER (PARTITION BY age_group, customer_gender)"
    )
    overall_share = float_ratio(segment_bookings, "sum(total_bookings) OVER ()")
    return project(
        genre_segments,
        "*",
        share_of_genre=genre_share,
        appeal_index=f"{genre_share} / {overall_share}",
    )
