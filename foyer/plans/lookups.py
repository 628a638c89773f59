"""Lookup dimensions that are not derived from bookings: calendar, pass plans and benefit types.

After overwriting one of them, its downstream tables must be rebuilt.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from foyer.operators.dimensions.calendar import CALENDAR_END, CALENDAR_START, dim_date
from foyer.operators.dimensions.passes import apply_price_updates, correct_usage_limit
from foyer.operators.quality import find_key_violations, require_none, warn_of_any
from foyer.plans.names import BENEFIT_TYPES, CALENDAR, PLANS
from foyer.sources.inputs import read_input
from foyer.sources.warehouse import Transaction, with_write_timestamp

LOOKUPS = frozenset({CALENDAR, PLANS, BENEFIT_TYPES})


def write_calendar(
    transaction: Transaction,
    holidays: DataFrame,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Write the date dimension."""
    return transaction.replace(
        CALENDAR, with_write_timestamp(dim_date(holidays, start, end))
    )


def write_plans(transaction: Transaction, plans: DataFrame) -> DataFrame:
    """Write the plan dimension."""
    return transaction.replace(PLANS, plans)


def write_benefit_types(
    transaction: Transaction, benefit_types: DataFrame, strict: bool = False
) -> DataFrame:
    """Check that `benefit_type_id` is unique and write the benefit type dimension.

    Redemptions join to the row with the lowest key, so duplicates cause no fan-out and only log a warning.
    With `strict`, they raise DataQualityError instead.
    """
    check = require_none if strict else warn_of_any
    check(
        find_key_violations(benefit_types, ["benefit_type_id"]),
        "benefit_type_id is not unique",
    )
    return transaction.replace(BENEFIT_TYPES, benefit_types)


def write_lookups(
    transaction: Transaction, data_dir: str, table_names: Collection[str] = LOOKUPS
) -> None:
    """Write the given lookup dimensions from the input tables in `data_dir`."""
    if CALENDAR in table_names:
        write_calendar(transaction, read_input(transaction.spark, data_dir, "holidays"))
    if PLANS in table_names:
        write_plans(transaction, read_input(transaction.spark, data_dir, "pass_plans"))
    if BENEFIT_TYPES in table_names:
        write_benefit_types(
            transaction, read_input(transaction.spark, data_dir, "benefit_types")
        )


def update_plan_prices(transaction: Transaction, updates: DataFrame) -> DataFrame:
    """Apply price corrections to the stored plans."""
    return transaction.replace(
        PLANS, apply_price_updates(transaction.read(PLANS), updates)
    )


def update_usage_limit(
    transaction: Transaction, benefit_type_id: str, usage_limit: int
) -> DataFrame:
    """Set the usage limit of one benefit in the stored benefit type dimension."""
    corrected = correct_usage_limit(
        transaction.read(BENEFIT_TYPES), benefit_type_id, usage_limit
    )
    return transaction.replace(BENEFIT_TYPES, corrected)
