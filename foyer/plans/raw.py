"""Write operations for the raw booking table. Derived tables are updated in the same transaction."""

from pyspark.sql import DataFrame

from foyer.operators.changes import IS_INSERT, Delta, get_latest_changes
from foyer.operators.joins import BitSet
from foyer.plans.extracts import EXTRACTS
from foyer.plans.names import LOAD_HISTORY, QUARANTINE, RAW
from foyer.plans.refresh import RefreshTiming, apply_delta
from foyer.sources.schemas import BOOKINGS, QUARANTINED_ROWS, RAW_COLUMNS
from foyer.sources.warehouse import MAINTAINED, Snapshot, Transaction

# Metadata key for the last assigned id. It is cleared whenever externally assigned ids are loaded.
LAST_ID = "last_row_id"


def import_bookings(transaction: Transaction, path: str) -> None:
    """Initialize the raw table from existing Parquet data. Derived tables must be rebuilt afterwards."""
    transaction.adopt(RAW, path, BOOKINGS, ["row_id"])
    for metadata_key in (MAINTAINED, LAST_ID):
        transaction.marks.pop(metadata_key, None)
    for extract in EXTRACTS:
        transaction.tables.pop(extract.name, None)


def import_quarantine(transaction: Transaction, path: str) -> None:
    """Initialize the quarantine table from existing Parquet data."""
    transaction.adopt(QUARANTINE, path, QUARANTINED_ROWS, ["quarantine_id"])
    transaction.marks.pop(LAST_ID, None)


def get_last_id(snapshot: Snapshot) -> int:
    """Return the high-water mark of the id sequence shared by raw rows and quarantine entries."""
    if LAST_ID in snapshot.marks:
        return snapshot.marks[LAST_ID]
    id_columns = {
        RAW: "row_id",
        QUARANTINE: "quarantine_id",
        LOAD_HISTORY: "last_row_id",
    }
    existing_tables = id_columns.keys() & snapshot.tables.keys()
    return max(
        [
            0,
            *(
                snapshot.read(table).selectExpr(f"max({id_columns[table]})").first()[0]
                or 0
                for table in existing_tables
            ),
        ]
    )


def append_bookings(transaction: Transaction, bookings: DataFrame) -> int:
    """Append bookings and return the row count. Their row ids must be new. The input is read several times."""
    row_count = bookings.count()
    if RAW not in transaction.tables:
        if MAINTAINED in transaction.marks:
            raise ValueError(
                "The warehouse keeps no raw table and only follows the change feed"
            )
        transaction.replace(RAW, bookings.selectExpr(*RAW_COLUMNS), ["row_id"])
    elif row_count:
        apply_delta(
            transaction,
            Delta(
                bookings.select("row_id"),
                bookings,
                BitSet.of(bookings.limit(0), "row_id"),
            ),
        )
    return row_count


def apply_changes(transaction: Transaction, changes: DataFrame) -> list[RefreshTiming]:
    """Apply the latest change to each row: upsert the row if that change is an insert, otherwise delete it.

    Before images are read from the warehouse, because the change feed may not contain the stored versions.
    """
    transaction.marks.pop(LAST_ID, None)
    latest_changes = transaction.hold(get_latest_changes(changes))
    replaced_ids = transaction.hold_bits(latest_changes, "row_id")
    return apply_delta(
        transaction,
        Delta(
            latest_changes.select("row_id"),
            latest_changes.filter(IS_INSERT),
            replaced_ids,
        ),
    )
