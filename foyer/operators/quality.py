"""Data quality checks for unenforced key constraints, orphaned facts, and pass rule violations."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from foyer.functions.conditions import case_when_label
from foyer.functions.numbers import add_amounts, cast_to_total_type
from foyer.functions.text import quoted
from foyer.operators.dimensions.passes import with_current_plan
from foyer.operators.facts.bookings import filter_pass_bookings
from foyer.operators.facts.subscriptions import PASS_HOLDER_KEY, PASS_BENEFITS
from foyer.operators.frames import DistinctCount, aggregate, project, summarize
from foyer.operators.joins import lookup_join, semi_join
from foyer.operators.ordering import top_n_per_key, with_row_number_by_date
from foyer.operators.records import SENT_FIELDS
from foyer.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_ERROR_EXAMPLES = 3

# Dimension -> foreign key column in the fact table. Movies have none and are looked up by movie_id.
DIMENSION_KEYS = {
    "customer": "customer_key",
    "venue": "venue_key",
    "date": "booking_date_key",
}

# Violation -> benefit -> SQL predicate that flags a redemption. Null values never count as violations.
PASS_RULES = {
    "EXPIRED": dict.fromkeys(
        PASS_BENEFITS, "datediff(booking_date, start_date) > plan.validity_days"
    ),
    "OVER_LIMIT": {
        "Movie": "use_number > plan.movie_benefit_limit",
        "Dining": "use_number > plan.dining_benefit_limit",
    },
    "BELOW_MINIMUM": {
        "Movie": "quantity < plan.movie_min_tickets",
        "Dining": "ticket_base_amount < plan.dining_min_bill_amount",
        "Snack": "snack_amount < plan.snack_min_order",
    },
    "OVER_CAP": {
        "Dining": "discount_amount > plan.dining_voucher_value",
        "Snack": "discount_amount > plan.snack_max_discount",
    },
}


class DataQualityError(Exception):
    """Raised when a table fails a check required for publishing."""


def require_none(violations: DataFrame, problem: str) -> None:
    """Raise DataQualityError with sample rows if `violations` is not empty."""
    if examples := violations.take(MAX_ERROR_EXAMPLES):
        raise DataQualityError(f"{problem}, for example: {examples}")


def warn_of_any(violations: DataFrame, problem: str) -> None:
    """Log a warning with sample rows if `violations` is not empty."""
    if examples := violations.take(MAX_ERROR_EXAMPLES):
        logger.warning("%s, for example: %s", problem, examples)


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return key values that are duplicated or contain a null, with their `row_count`."""
    violation_condition = " OR ".join(
        ["row_count > 1", *[f"{column} IS NULL" for column in key_columns]]
    )
    return aggregate(df, key_columns, row_count="count(*)").filter(violation_condition)


def find_current_version_violations(history: DataFrame) -> DataFrame:
    """Return customers that do not have exactly one current version."""
    return aggregate(
        history, ["customer_id"], current_versions="count_if(is_current)"
    ).filter("current_versions != 1")


def find_booking_key_violations(bookings: DataFrame) -> DataFrame:
    """Return blank and duplicate booking IDs, distinguishing exact duplicates from conflicting records.

    A key-only scan finds the invalid IDs first, so only their rows are compared across all fields.
    """
    keyed_bookings = project(bookings, "*", key="trim(booking_id)")
    invalid_keys = aggregate(keyed_bookings, ["key"], size="count(*)").filter(
        "size > 1 OR key = ''"
    )
    keyed_bookings = semi_join(
        keyed_bookings, materialize(invalid_keys.select("key")), ["key"]
    )
    payload_columns = ", ".join(name for name in SENT_FIELDS if name != "booking_id")
    key_stats = summarize(
        project(keyed_bookings, "*", content=f"struct({payload_columns})"),
        ["key"],
        row_count="count(*)",
        files=DistinctCount("source_file"),
        variants=DistinctCount("content"),
        excess_amount=add_amounts(
            "sum(total_amount)", "-max_by(total_amount, struct(loaded_at, row_id))"
        ),
    )
    problem_expr = case_when_label(
        {"BLANK_KEY": "key = ''", "REPEATED": "variants = 1"}, otherwise="CONFLICTING"
    )
    return key_stats.selectExpr(
        "key AS booking_id", f"{problem_expr} AS problem", "* EXCEPT (key)"
    )


def find_shared_passes(facts: DataFrame) -> DataFrame:
    """Return passes used by multiple customers, with the first holder and the date each was first shared."""
    holder_usage = aggregate(
        filter_pass_bookings(facts),
        PASS_HOLDER_KEY,
        size="count(*)",
        first_use="min(struct(booking_date, row_id))",
    )
    shared_passes = aggregate(
        holder_usage, ["subscription_id"], holders="count(*)", booking_rows="sum(size)"
    ).filter("holders > 1")
    first_holders = aggregate(
        top_n_per_key(holder_usage, ["subscription_id"], "first_use", 2),
        ["subscription_id"],
        first_holder_id="min_by(customer_id, place)",
        first_holder_rows="min_by(size, place)",
        first_shared_date="max(first_use.booking_date)",
    )
    return shared_passes.join(
        first_holders.hint("merge"), "subscription_id"
    ).selectExpr(
        "subscription_id",
        "holders",
        "first_holder_id",
        "booking_rows",
        "booking_rows - first_holder_rows AS other_holder_rows",
        "first_shared_date",
    )


def summarize_orphaned_facts(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the row count and revenue of keyed `facts` with no matching dimension row, by dimension and month."""
    missing_key_flags = [
        f"{key} IS NULL AS lacks_{name}" for name, key in DIMENSION_KEYS.items()
    ]
    subtotals = aggregate(
        facts,
        ["booking_month", "movie_id", *missing_key_flags],
        size="count(*)",
        amount="sum(total_amount)",
    )
    subtotals = lookup_join(
        subtotals, movies.select("movie_id", "movie_key"), ["movie_id"]
    )
    orphan_structs = ", ".join(
        f"struct({quoted(name)} AS dimension_name, sum(size) FILTER (WHERE lacks_{name}) AS orphan_rows, "
        f"{cast_to_total_type(f'sum(amount) FILTER (WHERE lacks_{name})')} AS orphan_amount)"
        for name in [*DIMENSION_KEYS, "movie"]
    )
    monthly_totals = aggregate(
        project(
            subtotals, "*", lacks_movie="movie_id IS NOT NULL AND movie_key IS NULL"
        ),
        ["booking_month"],
        fact_rows="sum(size)",
        orphans=f"array({orphan_structs})",
    )
    orphan_totals = monthly_totals.selectExpr("*", "inline(orphans)").filter(
        "orphan_rows > 0"
    )
    return orphan_totals.select(
        "dimension_name", "booking_month", "orphan_rows", "orphan_amount", "fact_rows"
    )


def profile_venue_nulls(venues: DataFrame) -> DataFrame:
    """Return a single row with null counts for venue name, city, type and coordinates."""
    required_columns = {
        "name": "venue_name",
        "city": "venue_city",
        "type": "venue_type",
        "coordinates": "latitude",
    }
    null_counts = {
        f"missing_{name}": f"count_if({column} IS NULL)"
        for name, column in required_columns.items()
    }
    return aggregate(venues, [], total_venues="count(*)", **null_counts)


def find_pass_rule_violations(facts: DataFrame, plans: DataFrame) -> DataFrame:
    """Return one row per redemption and violated plan rule."""
    pass_bookings = filter_pass_bookings(facts)
    stack_args = ", ".join(
        f"{quoted(benefit)}, {column}" for benefit, column in PASS_BENEFITS.items()
    )
    redemptions = pass_bookings.selectExpr(
        "*", f"stack({len(PASS_BENEFITS)}, {stack_args}) AS (benefit, discount_amount)"
    )
    redemptions = with_row_number_by_date(
        redemptions.filter("discount_amount > 0"),
        ["subscription_id", "benefit"],
        "use_number",
    )
    redemptions = lookup_join(
        redemptions,
        aggregate(pass_bookings, ["subscription_id"], start_date="min(booking_date)"),
        ["subscription_id"],
    )
    violation_exprs = ", ".join(
        f"if(benefit = {quoted(benefit)} AND {condition}, {quoted(violation)}, NULL)"
        for violation, rules in PASS_RULES.items()
        for benefit, condition in rules.items()
    )
    checked_redemptions = project(
        with_current_plan(redemptions, plans),
        "*",
        violations=f"array({violation_exprs})",
    )
    return checked_redemptions.selectExpr(
        "row_id",
        "benefit",
        "explode(violations) AS violation",
        "subscription_id",
        "booking_date",
        "discount_amount",
    ).filter("violation IS NOT NULL")
