"""Serve customer and booking data with PII masked."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foyer.functions.text import quoted
from foyer.operators.dimensions.customers import current_customers
from foyer.operators.governance import (
    ROLES,
    build_analyst_bookings,
    register_masked_view,
)
from foyer.plans.names import ANALYST_BOOKINGS
from foyer.queries.base import StarSchema, open_warehouse
from foyer.sources.warehouse import REFRESHED_AT

SERVED_COLUMNS = (
    "customer_name",
    "customer_email",
    "customer_phone",
    "customer_city",
    "loyalty_tier",
)


def masked_customers(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Register the masked view `customers_seen_by(role)` and return the union of its results for `roles`."""
    register_masked_view(
        current_customers(StarSchema(spark, data_dir).customers, *SERVED_COLUMNS),
        "customers_seen_by",
    )
    role_queries = [
        f"SELECT {role} AS role_name, * FROM customers_seen_by({role})"
        for role in map(quoted, roles)
    ]
    return spark.sql(" UNION ALL ".join(role_queries))


def masked_bookings_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish raw bookings for analysts, with PII masked and amounts redacted."""
    masked_df = build_analyst_bookings(StarSchema(spark, data_dir).bookings)
    return (
        open_warehouse(spark, warehouse_dir)
        .publish(ANALYST_BOOKINGS, masked_df)
        .drop(REFRESHED_AT)
    )
