"""Streaming file ingestion from the landing folder."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from foyer.functions.dates import utc_now
from foyer.operators.records import CSV_SUFFIXES, csv_files
from foyer.plans.customers import enable_customer_versioning
from foyer.plans.loading import load_uploads
from foyer.plans.refresh import maintain_tables
from foyer.plans.tables import TABLES
from foyer.sources.landing import read_uploads, stream_uploads
from foyer.sources.warehouse import Transaction, Warehouse
from foyer.streaming.runner import start_stream

# A backlog is processed in micro-batches of about this size.
MAX_BATCH_BYTES = 64 << 30


def ingest_files(
    warehouse: Warehouse,
    landing_dir: str,
    suffixes: Sequence[str] = CSV_SUFFIXES,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each new CSV file in the landing folder exactly once into the raw and quarantine tables.

    Any derived tables that already exist in the warehouse are updated as well.
    """
    return files_to_marts(
        warehouse, landing_dir, tables=(), suffixes=suffixes, every=every
    )


def files_to_marts(
    warehouse: Warehouse,
    landing_dir: str,
    as_of: date | None = None,
    tables: Collection[str] = TABLES,
    versioned: bool = False,
    suffixes: Sequence[str] = CSV_SUFFIXES,
    every: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Ingest each new CSV file exactly once, updating dimensions, facts and marts in the same commit.

    The first micro-batch builds `tables`, and later ones update them incrementally: new customers, venues and titles
    are inserted into their dimensions before the fact key lookups. `versioned` enables SCD Type 2 tracking of customer
    city changes from then on. The lookup tables must already exist in the warehouse. The reporting date `as_of`
    defaults to each micro-batch's processing date.
    """

    def load_and_refresh(transaction: Transaction, batch: DataFrame) -> None:
        if versioned:
            enable_customer_versioning(transaction)
        # Read uploads by name so a multipart upload is loaded in full even if the micro-batch has only some parts.
        uploads = [
            row.source_file
            for row in csv_files(batch, suffixes)
            .select("source_file")
            .distinct()
            .collect()
        ]
        raw_text = read_uploads(warehouse.spark, landing_dir, uploads)
        load_uploads(transaction, raw_text if uploads else raw_text.limit(0), suffixes)
        if tables:
            maintain_tables(transaction, as_of or utc_now().date(), tables)

    upload_stream = stream_uploads(warehouse.spark, landing_dir, max_batch_bytes)
    return start_stream(upload_stream, warehouse, "landing", load_and_refresh, every)
