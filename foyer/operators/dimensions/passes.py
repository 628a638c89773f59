"""The pass plans and the benefit catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from foyer.functions.text import quoted
from foyer.operators.frames import aggregate, project, update_where

# The snack discount is unlimited, which the catalogue represents with the sentinel value 999.
SNACK_BENEFIT_ID = "SNACK_DISCOUNT_20PCT"
NOMINAL_SNACK_LIMIT = 999


def apply_price_updates(plans: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each plan's latest price update to all of its versions and set `price_updated`.

    Updates with a null price or no matching plan are ignored. No new plan versions are created.
    """
    valid_updates = updates.filter("plan_price IS NOT NULL")
    latest_prices = aggregate(
        valid_updates, ["pass_plan_id"], new_price="max_by(plan_price, update_id)"
    )
    joined = plans.join(latest_prices, "pass_plan_id", "left")
    updated_plans = update_where(
        joined, "new_price IS NOT NULL", plan_price="new_price"
    )
    plan_columns = [column for column in plans.columns if column != "price_updated"]
    return project(updated_plans, *plan_columns, price_updated="new_price IS NOT NULL")


def correct_usage_limit(
    benefit_types: DataFrame, benefit_type_id: str, usage_limit: int
) -> DataFrame:
    """Set the usage limit for the given benefit type."""
    return update_where(
        benefit_types,
        f"benefit_type_id = {quoted(benefit_type_id)}",
        usage_limit=str(usage_limit),
    )


def with_current_plan(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the current pass plan as the struct column `plan`. Return no rows if there is no current plan.

    Bookings do not reference a plan, so a scalar subquery selects the current plan with the lowest key for all rows.
    """
    current_plan = (
        plans.filter("is_current").orderBy("pass_plan_key").limit(1).select(struct("*"))
    )
    return df.withColumn("plan", current_plan.scalar()).filter("plan IS NOT NULL")
