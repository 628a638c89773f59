"""Build the three fact tables, or compute subsets of them without publishing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foyer.operators.dimensions.customers import customer_keys
from foyer.operators.dimensions.venues import venue_keys
from foyer.operators.facts import redemptions, subscriptions
from foyer.operators.facts.bookings import with_dimension_keys
from foyer.plans.names import FACTS, REDEMPTIONS, SUBSCRIPTIONS
from foyer.plans.tables import TABLES
from foyer.queries.base import (
    REPORTING_DATE,
    StarSchema,
    open_warehouse,
    select_columns,
)
from foyer.sources.scratch import materialize

BOOKING_COLUMNS = """
    row_id booking_id customer_key customer_id venue_key venue_id movie_id booking_date_key booking_category
    raw_booking_category booking_status ticket_type booking_date booking_time quantity ticket_base_amount
    snack_amount gross_amount promo_code promo_discount pass_subscription_id pass_ticket_discount pass_snack_discount
    pass_dining_voucher restaurant_instant_discount total_pass_savings has_pass_benefit booking_charge_base
    booking_charge_gst booking_fee_total service_charge cover_charge_settlement tax_amount discount_applied
    convenience_fee total_amount total_savings payment_method payment_status is_cancelled rating created_at
    source_file
"""
SUBSCRIPTION_COLUMNS = """
    subscription_id customer_id pass_plan_key start_date end_date start_date_key end_date_key cohort_month
    cohort_quarter subscription_status days_since_purchase days_until_expiry pass_revenue movie_discounts_given
    dining_discounts_given snack_discounts_given total_dining_discounts total_discounts_given net_revenue_impact
    discount_to_revenue_ratio
"""
USAGE_COLUMNS = """
    subscription_id customer_id movie_benefits_used dining_benefits_used snack_benefits_used total_benefits_redeemed
    movie_utilization_pct dining_utilization_pct overall_utilization_pct customer_type is_multi_category
"""
ENGAGEMENT_COLUMNS = """
    subscription_id customer_id total_bookings movie_bookings dining_bookings snack_bookings bookings_per_week
    total_spend_during_pass avg_booking_value last_redemption_date redemption_span_days first_benefit_type
    payment_method transaction_id
"""
REDEMPTION_COLUMNS = """
    row_id holder_id subscription_id booking_id customer_id redemption_date benefit_category usage_sequence
    days_into_pass redemption_within_validity original_amount discount_amount final_amount customer_paid_amount
    discount_pct_of_original customer_savings_pct is_cancelled
"""
BENEFIT_DETAIL_COLUMNS = """
    row_id redemption_id booking_id benefit_category benefit_type_key benefit_value forfeited_amount ticket_category
    tickets_in_booking free_ticket_price dining_voucher_value restaurant_discount_pct restaurant_discount_amt
    snack_subtotal snack_discount_pct_applied
"""


def fact_bookings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the booking fact table, partitioned by date: cleaned rows with dimension keys and derived amounts."""
    facts_df = StarSchema(spark, data_dir).keyed_facts
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(
            FACTS, facts_df, TABLES[FACTS].partition_by
        ),
        BOOKING_COLUMNS,
    )


def fact_pass_subscription(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the subscription fact table and return each subscription's dates, status, revenue and discounts."""
    star = StarSchema(spark, data_dir)
    subscriptions_df = subscriptions.fact_pass_subscription(
        star.facts, star.plans, star.days, as_of
    )
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(SUBSCRIPTIONS, subscriptions_df),
        SUBSCRIPTION_COLUMNS,
    )


def pass_subscription_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's benefit usage relative to plan limits and the resulting customer type."""
    star = StarSchema(spark, data_dir)
    return select_columns(
        subscriptions.subscriptions(star.facts, star.plans, REPORTING_DATE),
        USAGE_COLUMNS,
    )


def pass_subscription_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's bookings, spend, first redeemed benefit and payment details."""
    star = StarSchema(spark, data_dir)
    subscriptions_df = subscriptions.subscriptions(
        star.facts, star.plans, REPORTING_DATE
    )
    return select_columns(
        subscriptions.with_first_benefit(subscriptions_df, star.facts),
        ENGAGEMENT_COLUMNS,
    )


def fact_benefit_redemption(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the redemption fact table and return each redemption's sequence number, validity and amounts."""
    star = StarSchema(spark, data_dir)
    subscriber_keys_df = customer_keys(
        star.bookings.filter("pass_subscription_id IS NOT NULL")
    )
    pass_facts_df = star.facts.filter("has_pass_benefit")
    keyed_facts_df = materialize(
        with_dimension_keys(
            pass_facts_df, subscriber_keys_df, venue_keys(star.bookings), star.days
        )
    )
    subscriptions_df = subscriptions.subscriptions(
        keyed_facts_df, star.plans, REPORTING_DATE
    )
    redemptions_df = redemptions.fact_benefit_redemption(
        keyed_facts_df, subscriptions_df, star.benefit_types
    )
    return select_columns(
        open_warehouse(spark, warehouse_dir).publish(REDEMPTIONS, redemptions_df),
        REDEMPTION_COLUMNS,
    )


def redemption_benefit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each redemption with its benefit type, forfeited amount and category-specific details."""
    star = StarSchema(spark, data_dir)
    details_df = redemptions.with_benefit_details(
        redemptions.redemptions(star.facts), star.benefit_types
    )
    return select_columns(details_df, BENEFIT_DETAIL_COLUMNS)


def pass_repurchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pass purchases per customer and identify repeat buyers."""
    return subscriptions.summarize_repurchases(
        subscriptions.subscription_activity(StarSchema(spark, data_dir).facts)
    )
