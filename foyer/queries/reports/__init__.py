"""Reports on venues, movies, passes, customers and revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foyer.operators.dimensions.calendar import CALENDAR_START
from foyer.operators.dimensions.customers import customer_keys
from foyer.operators.facts.subscriptions import subscriptions
from foyer.operators.marts.cohorts import customer_cohorts
from foyer.operators.marts.customers import customer_metrics
from foyer.operators.marts.daily import revenue_daily, revenue_day_totals
from foyer.operators.marts.movies import movie_analytics
from foyer.operators.marts.trends import build_trends_cube
from foyer.operators.marts.venues import venue_performance
from foyer.operators.reports import customers, finance, movies, passes, venues
from foyer.queries.base import REPORTING_DATE, StarSchema


def venues_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize venues by the combination of booking categories they offer."""
    return venues.summarize_by_category(StarSchema(spark, data_dir).venues)


def top_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten venues by booking count."""
    return venues.get_top_venues(StarSchema(spark, data_dir).venues)


def venues_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize venue counts, bookings, ratings and pass support by venue type."""
    return venues.summarize_by_type(StarSchema(spark, data_dir).venues)


def venues_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize venues and their bookings by city and state."""
    return venues.summarize_by_city(StarSchema(spark, data_dir).venues)


def multi_category_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten multi-category venues by booking count."""
    return venues.get_top_multi_category_venues(StarSchema(spark, data_dir).venues)


def venue_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all venues by revenue, overall and within each city."""
    star = StarSchema(spark, data_dir)
    return venues.rank_by_revenue(
        venue_performance(star.venues, star.facts, REPORTING_DATE)
    )


def movie_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by bookings, revenue and rating, and by bookings within each genre."""
    star = StarSchema(spark, data_dir)
    return movies.rank_by_popularity(
        movie_analytics(star.movies, star.facts, star.customers)
    )


def genre_audience_appeal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's audience appeal by age group and gender."""
    star = StarSchema(spark, data_dir)
    return movies.compute_genre_appeal(star.movies, star.facts, star.customers)


def pass_revenue_and_subscribers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return total pass revenue, subscriber counts and the share of customers with a pass."""
    star = StarSchema(spark, data_dir)
    return passes.summarize_revenue_and_subscribers(
        subscriptions(star.facts, star.plans, as_of), customer_keys(star.bookings)
    )


def pass_adoption_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by the share of their customers who have held a pass."""
    star = StarSchema(spark, data_dir)
    return passes.rank_cities_by_adoption(star.customers, star.facts)


def benefit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage and cost by benefit."""
    star = StarSchema(spark, data_dir)
    return passes.summarize_benefit_usage(star.facts, star.benefit_types)


def pass_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pass revenue with discount costs by purchase month."""
    star = StarSchema(spark, data_dir)
    return passes.compute_pass_roi(star.facts, star.plans)


def pass_daily_subscriptions(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize new, expired and active subscriptions, pass sales and benefit redemptions by day."""
    star = StarSchema(spark, data_dir)
    return passes.summarize_daily_subscriptions(
        star.facts, star.plans, star.days, as_of
    )


def pass_vs_non_pass(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare pass and non-pass bookings over the full reporting period."""
    return passes.compare_pass_vs_non_pass(
        StarSchema(spark, data_dir).facts, CALENDAR_START, as_of
    )


def rfm_segment_matrix(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Group customers by their recency, frequency and monetary (RFM) scores."""
    return customers.build_rfm_matrix(StarSchema(spark, data_dir).facts, as_of)


def lifetime_value_histogram(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the distribution of lifetime revenue by activity status."""
    star = StarSchema(spark, data_dir)
    return customers.build_lifetime_value_histogram(
        customer_metrics(star.customers, star.facts, as_of)
    )


def customer_demographics(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize activity status by gender, age group, loyalty tier and state to identify churn risk."""
    star = StarSchema(spark, data_dir)
    return customers.summarize_demographics(
        customer_metrics(star.customers, star.facts, as_of)
    )


def booking_trends_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over month, weekday, category, gender and age group, with exact distinct counts."""
    star = StarSchema(spark, data_dir)
    return build_trends_cube(star.facts, star.customers, star.days)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all cohorts into one retention curve, with revenue per acquired customer by cohort age."""
    return customers.build_retention_curve(
        customer_cohorts(StarSchema(spark, data_dir).facts)
    )


def fiscal_revenue_by_day_type(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize revenue by fiscal quarter and day type (holiday, weekend or weekday)."""
    star = StarSchema(spark, data_dir)
    return finance.summarize_revenue_by_day_type(
        revenue_daily(revenue_day_totals(star.facts), star.calendar, as_of)
    )
