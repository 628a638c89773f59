"""The redemption fact table, which records the benefits redeemed by pass bookings."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from foyer.functions.conditions import case_when, null_as_false
from foyer.functions.keys import digest_id, surrogate_key
from foyer.functions.numbers import cast_to_total_type, percent
from foyer.functions.text import is_in, quoted
from foyer.operators.facts.bookings import filter_pass_bookings
from foyer.operators.frames import aggregate, project
from foyer.operators.joins import lookup_join
from foyer.operators.ordering import first_row_per_key, with_row_number_by_date


class Benefit(NamedTuple):
    """A benefit type, with its catalogue id and the names of its discount and original amount columns."""

    category: str
    type_id: str
    discount: str
    original: str


# In order of precedence: a booking with multiple discounts counts as one redemption of the first matching benefit.
BENEFITS = (
    Benefit("Movie", "MOVIE_FREE_TICKET", "pass_ticket_discount", "ticket_base_amount"),
    Benefit(
        "Dining Voucher",
        "DINING_VOUCHER_250",
        "pass_dining_voucher",
        "ticket_base_amount",
    ),
    Benefit(
        "Restaurant Instant",
        "DINING_INSTANT_DISCOUNT_10PCT",
        "restaurant_instant_discount",
        "ticket_base_amount",
    ),
    Benefit("Snack", "SNACK_DISCOUNT_20PCT", "pass_snack_discount", "snack_amount"),
)

# Maps each category to its category-specific columns and their source columns.
CATEGORY_DETAILS = {
    "Movie": {
        "ticket_category": "ticket_type",
        "tickets_in_booking": "quantity",
        "free_ticket_price": "discount_amount",
    },
    "Dining Voucher": {"dining_voucher_value": "benefit_value"},
    "Restaurant Instant": {
        "restaurant_discount_pct": "benefit_value",
        "restaurant_discount_amt": "discount_amount",
    },
    "Snack": {
        "snack_subtotal": "snack_amount",
        "snack_discount_pct_applied": "benefit_value",
    },
}

# Minimum bill for a dining voucher when the catalogue does not specify one.
DEFAULT_MINIMUM_BILL = 250

# A typical pass uses one salt bucket. The salt increments every 100 redemptions and wraps around after the last bucket.
USES_PER_SALT, SALTS = 100, 4096

HOLDER_COLUMNS = (
    "subscription_id",
    "subscription_key",
    "pass_plan_key",
    "start_date",
    "end_date",
)
STORED_COLUMNS = """
    redemption_key redemption_id row_id booking_id subscription_key subscription_id holder_id customer_key customer_id
    venue_key pass_plan_key benefit_type_key redemption_date_key redemption_date redemption_time booking_category
    is_cancelled benefit_category usage_sequence days_into_pass redemption_within_validity original_amount
    discount_amount final_amount customer_paid_amount discount_pct_of_original customer_savings_pct benefit_value
    forfeited_amount customer_pass_purchase_count is_repeat_pass_buyer source_file
""".split() + [column for details in CATEGORY_DETAILS.values() for column in details]


def redemptions(facts: DataFrame) -> DataFrame:
    """Return discounted pass bookings with their benefit category, catalogue id and amounts."""

    def build_benefit_case(get_expr: Callable[[Benefit], str]) -> str:
        return case_when(
            (f"{benefit.discount} > 0", get_expr(benefit)) for benefit in BENEFITS
        )

    return project(
        filter_pass_bookings(facts).filter(
            " OR ".join(f"{benefit.discount} > 0" for benefit in BENEFITS)
        ),
        "*",
        benefit_category=build_benefit_case(lambda benefit: quoted(benefit.category)),
        benefit_type_id=build_benefit_case(lambda benefit: quoted(benefit.type_id)),
        discount_amount=build_benefit_case(lambda benefit: benefit.discount),
        original_amount=build_benefit_case(lambda benefit: benefit.original),
    )


def with_benefit_type(df: DataFrame, benefit_types: DataFrame) -> DataFrame:
    """Left join the benefit catalogue on `benefit_type_id`. Catalogue columns are null for unmatched benefits."""
    supported_types = benefit_types.filter(
        is_in("benefit_type_id", [benefit.type_id for benefit in BENEFITS])
    )
    benefit_lookup = project(
        first_row_per_key(supported_types, ["benefit_type_id"], "benefit_type_key"),
        "benefit_type_id",
        "benefit_type_key",
        "benefit_name",
        "min_transaction_value",
        benefit_value="discount_value",
        catalogue_category="benefit_category",
    )
    # Safe to broadcast: the lookup has at most one row for each of the four benefits.
    return df.join(broadcast(benefit_lookup), "benefit_type_id", "left")


def with_benefit_details(
    redemptions_df: DataFrame, benefit_types: DataFrame
) -> DataFrame:
    """Add catalogue attributes, the redemption id, the forfeited voucher amount and category-specific columns."""
    shortfall = f"greatest(coalesce(min_transaction_value, {DEFAULT_MINIMUM_BILL}) - original_amount, 0)"
    return project(
        with_benefit_type(redemptions_df, benefit_types),
        "*",
        redemption_id=digest_id("RED_", "concat(booking_id, benefit_category)", 12),
        forfeited_amount=cast_to_total_type(
            f"if(benefit_category = 'Dining Voucher', {shortfall}, 0)"
        ),
        **{
            column: f"if(benefit_category = {quoted(category)}, {source}, NULL)"
            for category, details in CATEGORY_DETAILS.items()
            for column, source in details.items()
        },
    )


def fact_benefit_redemption(
    facts: DataFrame, subscriptions: DataFrame, benefit_types: DataFrame
) -> DataFrame:
    """Build one fact row per redemption and pass holder, evaluated against that holder's validity period.

    `facts` must include the dimension keys. Redemptions of a shared pass intentionally fan out to every holder;
    no other job uses this grain.
    """
    redemptions_df = redemptions(facts)
    numbered_redemptions = with_row_number_by_date(
        redemptions_df, ["subscription_id", "benefit_category"], "usage_sequence"
    )
    purchase_counts = aggregate(
        subscriptions.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        passes_bought="count(*)",
    )
    df = lookup_join(
        with_benefit_details(numbered_redemptions, benefit_types),
        purchase_counts,
        ["customer_id"],
    )
    df = project(
        _join_pass_holders(
            df,
            subscriptions,
            aggregate(redemptions_df, ["subscription_id"], uses="count(*)"),
        ),
        "*",
        redemption_key=surrogate_key("booking_id", "benefit_category"),
        redemption_date="booking_date",
        redemption_date_key="booking_date_key",
        redemption_time="booking_time",
        days_into_pass="datediff(booking_date, start_date)",
        redemption_within_validity="start_date <= booking_date AND booking_date <= end_date",
        final_amount=cast_to_total_type("original_amount - discount_amount"),
        customer_paid_amount="total_amount",
        discount_pct_of_original=percent("discount_amount", "original_amount"),
        customer_savings_pct=percent("discount_amount", "total_amount"),
        customer_pass_purchase_count="passes_bought",
        is_repeat_pass_buyer=null_as_false("passes_bought > 1"),
    )
    return df.selectExpr(*STORED_COLUMNS)


def _join_pass_holders(
    numbered_redemptions: DataFrame, subscriptions: DataFrame, usage_counts: DataFrame
) -> DataFrame:
    """Join each redemption to the holders of its pass using a salted join.

    Adaptive query execution detects skew in a join's input, but here the skew is in the output. Heavily used passes
    are therefore salted by sequence number, and their holders are replicated across the salt buckets in use.
    """
    salted_holders = project(
        subscriptions.join(usage_counts, "subscription_id"),
        *HOLDER_COLUMNS,
        holder_id="customer_id",
        salt=f"explode(sequence(0, least(uses div {USES_PER_SALT}, {SALTS - 1})))",
    )
    salted_redemptions = project(
        numbered_redemptions,
        "*",
        salt=f"(usage_sequence div {USES_PER_SALT}) % {SALTS}",
    )
    return lookup_join(
        salted_redemptions, salted_holders, ["subscription_id", "salt"], how="inner"
    )
