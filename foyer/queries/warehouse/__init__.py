"""Warehouse-wide operations: rebuilds, audits and change feed previews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foyer.operators.changes import compute_net_changes
from foyer.plans.audits import DECLARED_KEYS, build_duplicate_key_report
from foyer.plans.names import CUSTOMERS, QUARANTINE
from foyer.plans.raw import import_quarantine
from foyer.plans.refresh import get_maintained_tables
from foyer.plans.tables import TABLES
from foyer.queries.base import REPORTING_DATE, open_warehouse
from foyer.sources.inputs import input_path, read_input


def change_feed_net_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net changes that the change feed would apply to the raw table."""
    return compute_net_changes(
        read_input(spark, data_dir, "bookings"),
        read_input(spark, data_dir, "booking_changes"),
    )
