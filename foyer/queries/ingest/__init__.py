"""Ingest lines from the landing zone, and monitor and reprocess quarantined records."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from foyer.operators.frames import aggregate, project
from foyer.plans.names import LOAD_HISTORY, QUARANTINE, RAW
from foyer.plans.raw import import_bookings, import_quarantine
from foyer.queries.base import REPORTING_DATE, open_warehouse
from foyer.sources.inputs import input_path, read_input
from foyer.sources.warehouse import Snapshot
