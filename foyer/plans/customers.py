"""Backfills for the versioned (SCD Type 2) customer tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from foyer.functions.dates import to_utc
from foyer.operators.dimensions.customers import extract_customer_profiles, dim_customer
from foyer.operators.dimensions.history import TRACKED_CITY_ATTRIBUTES, customer_history
from foyer.operators.frames import assign
from foyer.operators.quality import find_current_version_violations, require_none
from foyer.plans.names import (
    CUSTOMER_BOOKINGS,
    CUSTOMER_HISTORY,
    CUSTOMER_VERSIONS,
    CUSTOMERS,
)
from foyer.plans.parallel import run_in_parallel
from foyer.plans.refresh import build_tables, get_maintained_tables
from foyer.plans.tables import VERSIONED
from foyer.sources.warehouse import Transaction, Warehouse, with_write_timestamp

logger = logging.getLogger(__name__)

# Booking columns retained to derive a customer's tier and pass flag when a new version is merged.
BOOKING_COLUMNS = ("row_id", "customer_id", "booking_id", "shows_pass")


def with_audit_timestamps(versions: DataFrame) -> DataFrame:
    """Set `updated_at` on all rows and `created_at` on new rows before they are written."""
    now = to_utc("current_timestamp()")
    created_at = (
        f"coalesce(created_at, {now})" if "created_at" in versions.columns else now
    )
    return assign(versions, created_at=created_at, updated_at=now)


def load_customers(warehouse: Warehouse, bookings: DataFrame) -> int:
    """Initialize the versioned dimension with version 1 of every customer and return the inserted row count."""
    with warehouse.transaction() as transaction:
        customer_bookings = extract_customer_profiles(bookings).select(*BOOKING_COLUMNS)
        versions, _ = run_in_parallel(
            warehouse.spark,
            lambda: transaction.replace(
                CUSTOMER_VERSIONS,
                with_audit_timestamps(dim_customer(bookings)),
                ["customer_id"],
            ),
            lambda: transaction.replace(
                CUSTOMER_BOOKINGS, customer_bookings, ["row_id", "customer_id"]
            ),
        )
    inserted_count = versions.count()
    logger.info("Inserted %d customers", inserted_count)
    return inserted_count


def enable_customer_versioning(transaction: Transaction) -> None:
    """Permanently enable SCD Type 2 location tracking on `dim_customer`. Facts and marts use the current versions."""
    if not transaction.marks.get(VERSIONED):
        transaction.marks[VERSIONED] = True
        if as_of := get_maintained_tables(transaction).get(CUSTOMERS):
            build_tables(transaction, as_of, [CUSTOMERS])


def backfill_history(
    warehouse: Warehouse,
    bookings: DataFrame,
    tracked: Mapping[str, str] = TRACKED_CITY_ATTRIBUTES,
) -> DataFrame:
    """Rebuild the full history. It is published only if every customer has exactly one current version."""
    with warehouse.transaction() as transaction:
        history = transaction.replace(
            CUSTOMER_HISTORY, with_write_timestamp(customer_history(bookings, tracked))
        )
        require_none(
            find_current_version_violations(history),
            "A customer does not have exactly one current version",
        )
    return history
