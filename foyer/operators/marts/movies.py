"""The movie mart."""

from pyspark.sql import DataFrame

from foyer.functions.categories import IS_MOVIE
from foyer.functions.numbers import RATING_TYPE, PERCENT_TYPE, mean, percent
from foyer.operators.dimensions.customers import current_customers
from foyer.operators.frames import aggregate, distinct_counts, project
from foyer.operators.joins import lookup_join
from foyer.operators.marts import measures

# Movie ticket bookings with a non-null title. Excludes snack orders.
IS_SCREENING = f"{IS_MOVIE} AND movie_title IS NOT NULL"

AUDIENCE_COLUMNS = ("customer_gender", "age_group", "customer_city")
MOVIE_ATTRIBUTES = (
    "movie_key",
    "movie_id",
    "movie_title",
    "event_language",
    "genre",
    "certification",
    "duration_minutes",
)

BOOKING_COUNTS = {
    "total_bookings": measures.BOOKINGS.where,
    "male_bookings": "customer_gender = 'Male'",
    "female_bookings": "customer_gender = 'Female'",
    "age_18_25_bookings": "age_group = '18-25'",
    "age_26_35_bookings": "age_group = '26-35'",
    "age_36_45_bookings": "age_group = '36-45'",
    "rated_bookings": measures.RATED_BOOKINGS.where,
    "highly_rated_bookings": measures.HIGHLY_RATED_BOOKINGS.where,
}


def movie_analytics(
    movies: DataFrame, facts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate revenue, ratings and demographics (from current customer profiles) per title with ticket sales."""
    title_key = ["movie_title"]
    tickets = facts.filter(IS_SCREENING)
    profiles = current_customers(customers, *AUDIENCE_COLUMNS)
    sales = aggregate(
        tickets,
        title_key,
        total_tickets_sold="sum(quantity)",
        total_revenue="sum(total_amount)",
        avg_booking_value=mean("total_amount"),
        max_booking_value="max(total_amount)",
        avg_customer_rating=mean("rating", RATING_TYPE),
        **measures.BOOKING_PERIOD,
    )
    booking_counts = distinct_counts(
        lookup_join(tickets, profiles, ["customer_id"]),
        title_key,
        "booking_id",
        **BOOKING_COUNTS,
    )
    viewers = lookup_join(
        tickets.select(*title_key, "customer_id").distinct(), profiles, ["customer_id"]
    )
    audience_counts = aggregate(
        viewers,
        title_key,
        unique_customers="count(customer_id)",
        cities_with_bookings="count(DISTINCT customer_city)",
    )
    for right_df in (movies.select(*MOVIE_ATTRIBUTES), booking_counts, audience_counts):
        sales = sales.join(right_df.hint("merge"), title_key, "left")
    return project(
        sales,
        "*",
        high_rating_pct=percent(
            "highly_rated_bookings", "rated_bookings", PERCENT_TYPE
        ),
        days_in_theaters=measures.BOOKING_SPAN_DAYS,
    )
