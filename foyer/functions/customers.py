"""Loyalty tier and age group rules."""

from pyspark.sql import SparkSession

from foyer.functions.conditions import case_when_label
from foyer.functions.numbers import TOTAL_TYPE, is_plain_number

# Tier -> (minimum lifetime value, minimum bookings). Meeting either threshold is enough.
LOYALTY_TIERS = {"Platinum": (50000, 20), "Gold": (25000, 10), "Silver": (10000, 5)}
BASE_TIER = "Bronze"

# Age group -> maximum age (inclusive).
AGE_GROUPS = {"Under 18": 17, "18-25": 25, "26-35": 35, "36-45": 45, "46-55": 55}
OLDEST_AGE_GROUP = "56+"
UNKNOWN_AGE = "Unknown"


def loyalty_tier(lifetime_value: str, bookings: str) -> str:
    """Return the highest tier reached by lifetime value or bookings. If the value is null, only bookings count."""
    tier_conditions = {
        tier: f"{lifetime_value} >= {min_value} OR {bookings} >= {min_bookings}"
        for tier, (min_value, min_bookings) in LOYALTY_TIERS.items()
    }
    return case_when_label(tier_conditions, otherwise=BASE_TIER)


def age_in_years(age_text: str) -> str:
    """Parse a partner-supplied age ('31', ' 25.6') into whole years, or null if it is not a plain number."""
    age = f"trim({age_text})"
    # If the number overflows the decimal type, only its sign matters.
    years = f"coalesce(try_cast({age} AS decimal(38,0)), if(startswith({age}, '-'), -1E37BD, 1E37BD))"
    return f"if({is_plain_number(age)}, {years}, NULL)"


def age_group(years: str) -> str:
    """Map an age in whole years to its age group."""
    group_conditions = {
        group: f"{years} <= {max_age}" for group, max_age in AGE_GROUPS.items()
    }
    return case_when_label(
        {UNKNOWN_AGE: f"{years} IS NULL", **group_conditions},
        otherwise=OLDEST_AGE_GROUP,
    )


def register_customer_rules(spark: SparkSession) -> None:
    """Make `loyalty_tier(lifetime_value, bookings)` and `age_group(age_text)` callable from SQL."""
    definitions = {
        f"loyalty_tier(lifetime_value {TOTAL_TYPE}, bookings bigint)": loyalty_tier(
            "lifetime_value", "bookings"
        ),
        "age_group(age_text string)": age_group(age_in_years("age_text")),
    }
    for signature, body in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS string RETURN {body}"
        )
