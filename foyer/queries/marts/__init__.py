"""Build the nine data marts, or compute subsets of them without publishing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foyer.operators.facts.subscriptions import subscriptions
from foyer.operators.marts import (
    cohorts,
    customers,
    daily,
    movies,
    passes,
    trends,
    venues,
)
from foyer.plans import names
from foyer.queries.base import (
    REPORTING_DATE,
    StarSchema,
    open_warehouse,
    select_columns,
)

CUSTOMER_COLUMNS = """
    customer_id customer_name customer_gender age_group customer_city user_state user_country loyalty_tier
    user_signup_date total_bookings movie_bookings dining_bookings event_bookings lifetime_revenue avg_booking_value
    max_booking_value min_booking_value total_discounts_received avg_discount_per_booking discount_rate_pct
    first_booking_date last_booking_date customer_tenure_days days_since_last_booking unique_booking_days
    bookings_per_day cancelled_bookings cancellation_rate_pct avg_rating_given bookings_with_reviews customer_status
"""
REVENUE_COLUMNS = """
    booking_date year quarter month month_name week_of_year day_of_month day_name is_weekend is_holiday total_revenue
    avg_booking_value total_discounts total_convenience_fees total_bookings unique_customers movie_bookings
    dining_bookings event_bookings movie_revenue dining_revenue event_revenue confirmed_bookings cancelled_bookings
    cancellation_rate_pct successful_payments failed_payments revenue_7day_ma revenue_30day_ma
"""
VENUE_COLUMNS = """
    venue_id venue_name venue_type venue_city venue_capacity total_bookings unique_customers days_with_bookings
    bookings_per_customer total_revenue avg_booking_value revenue_per_booking total_tickets_sold
    avg_tickets_per_booking avg_capacity_utilization_pct movie_bookings dining_bookings event_bookings movie_revenue
    dining_revenue event_revenue first_booking_date last_booking_date days_active days_since_last_booking venue_status
"""
SATISFACTION_COLUMNS = """
    venue_id total_bookings avg_customer_rating bookings_with_ratings high_rating_pct cancelled_bookings
    cancellation_rate_pct pass_bookings pass_revenue pass_penetration_pct
"""
VENUE_DAY_COLUMNS = """
    venue_id booking_date total_bookings unique_customers cancelled_bookings tickets_sold total_revenue
    avg_booking_value avg_rating capacity_utilization_pct revenue_7day
"""
MOVIE_COLUMNS = """
    movie_title event_language genre certification duration_minutes total_bookings unique_customers
    total_tickets_sold total_revenue avg_booking_value max_booking_value male_bookings female_bookings
    age_18_25_bookings age_26_35_bookings age_36_45_bookings cities_with_bookings avg_customer_rating
    highly_rated_bookings high_rating_pct first_booking_date last_booking_date days_in_theaters
"""
TREND_COLUMNS = """
    year month month_name week_of_year day_name is_weekend booking_category customer_gender age_group loyalty_tier
    customer_city total_bookings unique_customers total_revenue avg_booking_value total_tickets bookings_per_customer
"""
COHORT_COLUMNS = """
    cohort_month cohort_year cohort_month_name activity_month months_since_first cohort_size active_customers
    total_bookings total_revenue retention_rate_pct bookings_per_customer revenue_per_customer
"""
PASS_COLUMNS = """
    subscription_id customer_id customer_name customer_city pass_plan_name start_date end_date cohort_month
    subscription_status days_until_expiry pass_revenue movie_discounts_given dining_discounts_given
    snack_discounts_given total_discounts_given net_revenue_impact discount_to_revenue_ratio is_multi_category
"""
PASS_SEGMENT_COLUMNS = """
    subscription_id customer_id movie_benefits_used dining_benefits_used movie_utilization_pct dining_utilization_pct
    overall_utilization_pct customer_type is_power_user is_casual_user is_underutilizer
"""
PASS_TIMING_COLUMNS = """
    subscription_id customer_id first_redemption_date last_redemption_date first_benefit_type
    days_to_first_redemption days_to_last_redemption redemption_span_days
"""
PASS_BOOKING_COLUMNS = """
    subscription_id customer_id total_bookings movie_bookings dining_bookings snack_bookings total_spend_during_pass
    avg_booking_value bookings_per_week
"""
PASS_DAY_COLUMNS = """
    booking_date is_holiday total_bookings total_unique_customers total_revenue total_tickets_sold pass_bookings
    pass_unique_customers pass_revenue pass_tickets_sold non_pass_bookings non_pass_unique_customers non_pass_revenue
    non_pass_tickets_sold pass_penetration_pct pass_revenue_contribution_pct pass_revenue_7day_ma
    pass_revenue_30day_ma pass_bookings_30day_ma pass_penetration_7day_ma
"""
PASS_DAY_DISCOUNT_COLUMNS = """
    booking_date total_pass_discounts_given pass_movie_discounts pass_dining_vouchers pass_snack_discounts
    pass_restaurant_instant_discounts pass_discount_rate_pct pass_movie_bookings pass_dining_bookings
    pass_snack_bookings non_pass_movie_bookings non_pass_dining_bookings non_pass_snack_bookings
"""
PASS_DAY_COMPARISON_COLUMNS = """
    booking_date avg_booking_value pass_avg_booking_value non_pass_avg_booking_value pass_avg_value_difference
    pass_tickets_per_booking_difference pass_cancellation_rate_pct non_pass_cancellation_rate_pct pass_avg_rating
    non_pass_avg_rating
"""


def customer_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the customer mart: bookings, lifetime revenue, discounts, recency and status per customer."""
    star = StarSchema(spark, data_dir)
    mart_df = customers.customer_metrics(star.customers, star.facts, as_of)
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(names.CUSTOMER_METRICS, mart_df),
        CUSTOMER_COLUMNS,
    )


def revenue_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the finance mart: gap-filled daily revenue by category, with payments and moving averages."""
    star = StarSchema(spark, data_dir)
    mart_df = daily.revenue_daily(
        daily.revenue_day_totals(star.facts), star.calendar, as_of
    )
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(names.REVENUE_DAILY, mart_df),
        REVENUE_COLUMNS,
    )


def venue_performance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the venue mart and return booking volume, revenue, capacity utilization and status per venue."""
    star = StarSchema(spark, data_dir)
    mart_df = venues.venue_performance(star.venues, star.facts, as_of)
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(names.VENUE_PERFORMANCE, mart_df),
        VENUE_COLUMNS,
    )


def venue_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's ratings, cancellations and share of pass bookings."""
    star = StarSchema(spark, data_dir)
    return select_columns(
        venues.venue_performance(star.venues, star.facts, REPORTING_DATE),
        SATISFACTION_COLUMNS,
    )


def venue_daily_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the venue time series: bookings, revenue, ratings and capacity utilization per venue and day."""
    mart_df = venues.venue_daily_metrics(StarSchema(spark, data_dir).facts)
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(names.VENUE_DAYS, mart_df),
        VENUE_DAY_COLUMNS,
    )


def movie_analytics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the movie mart: tickets, revenue, audience demographics and ratings per title."""
    star = StarSchema(spark, data_dir)
    mart_df = movies.movie_analytics(star.movies, star.facts, star.customers)
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(names.MOVIE_ANALYTICS, mart_df),
        MOVIE_COLUMNS,
    )


def booking_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the marketing mart: bookings by calendar period, category, gender, age group, loyalty tier and city."""
    star = StarSchema(spark, data_dir)
    mart_df = trends.booking_trends(star.facts, star.customers, star.days)
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(names.BOOKING_TRENDS, mart_df),
        TREND_COLUMNS,
    )


def customer_cohorts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the retention mart: customer activity by acquisition month and activity month."""
    mart_df = cohorts.customer_cohorts(StarSchema(spark, data_dir).facts)
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(names.COHORTS, mart_df),
        COHORT_COLUMNS,
    )


def pass_performance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the pass mart and return each subscriber's pass revenue versus redeemed discounts."""
    star = StarSchema(spark, data_dir)
    subscriptions_df = subscriptions(star.facts, star.plans, as_of)
    mart_df = passes.pass_performance(
        subscriptions_df, star.facts, star.customers, star.benefit_types, as_of
    )
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(names.PASS_PERFORMANCE, mart_df),
        PASS_COLUMNS,
    )


def pass_performance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's capped utilization and segment, using the pass mart's rules."""
    star = StarSchema(spark, data_dir)
    return select_columns(
        passes.segment_subscribers(
            subscriptions(star.facts, star.plans, REPORTING_DATE)
        ),
        PASS_SEGMENT_COLUMNS,
    )


def pass_performance_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's first and last redemption dates and first redeemed benefit."""
    star = StarSchema(spark, data_dir)
    subscriptions_df = subscriptions(star.facts, star.plans, REPORTING_DATE)
    return select_columns(
        passes.compute_redemption_timing(
            subscriptions_df, star.facts, star.benefit_types
        ),
        PASS_TIMING_COLUMNS,
    )


def pass_performance_bookings(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each subscriber's pass bookings, spend and weekly booking rate."""
    star = StarSchema(spark, data_dir)
    subscriptions_df = subscriptions(star.facts, star.plans, as_of)
    return select_columns(
        passes.summarize_subscriber_bookings(subscriptions_df, star.facts, as_of),
        PASS_BOOKING_COLUMNS,
    )


def pass_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the daily pass mart and return pass versus non-pass volume and revenue with moving averages."""
    star = StarSchema(spark, data_dir)
    mart_df = daily.pass_daily_kpis(
        daily.pass_day_totals(star.facts), star.calendar, as_of
    )
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(names.PASS_DAILY, mart_df),
        PASS_DAY_COLUMNS,
    )


def pass_daily_discounts(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return daily pass discounts by benefit and booking counts by category."""
    star = StarSchema(spark, data_dir)
    return select_columns(
        daily.pass_daily_kpis(daily.pass_day_totals(star.facts), star.days, as_of),
        PASS_DAY_DISCOUNT_COLUMNS,
    )


def pass_daily_comparison(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare daily pass and non-pass bookings by value, tickets per booking, cancellation rate and rating."""
    star = StarSchema(spark, data_dir)
    return select_columns(
        daily.pass_daily_kpis(daily.pass_day_totals(star.facts), star.days, as_of),
        PASS_DAY_COMPARISON_COLUMNS,
    )
