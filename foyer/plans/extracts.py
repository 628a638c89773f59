"""Narrow extracts of the raw table, each partitioned by a key used to recompute derived tables.

Extracts are also partitioned by row ID. A change therefore rewrites only the affected ID ranges, and lookups by
customer, venue, title, pass or date avoid a full table scan.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foyer.functions.text import clean_id
from foyer.operators.changes import Delta
from foyer.operators.dimensions.customers import SOURCE_COLUMNS
from foyer.operators.frames import project
from foyer.plans.parallel import run_in_parallel
from foyer.sources.schemas import BOOKINGS
from foyer.sources.warehouse import Snapshot, Transaction

_BASE_COLUMNS = "booking_id user_id booking_date booking_category quantity total_amount rating cancellation_date"
_PASS_COLUMNS = (
    "pass_subscription_id pass_ticket_discount pass_snack_discount pass_dining_voucher"
)


class Extract(NamedTuple):
    """A table of raw `columns` (whitespace-separated) for rows where `key_sql` produces a non-null `key`."""

    name: str
    key: str
    key_sql: str
    columns: str

    @property
    def kept(self) -> list[str]:
        """The raw columns stored in the extract, including `row_id`."""
        return list(dict.fromkeys(["row_id", *self.columns.split()]))

    def only(self, columns: Collection[str]) -> Self:
        """Return a copy restricted to `columns`, which must include the key's source column."""
        return self._replace(
            columns=" ".join(column for column in self.kept if column in columns)
        )

    def as_stored(self, snapshot: Snapshot) -> Self:
        """Return a copy restricted to the columns in the stored table's schema."""
        return self.only(snapshot.tables[self.name].columns)

    def create(self, transaction: Transaction, bookings: DataFrame) -> None:
        """Write the extract table from raw `bookings`."""
        transaction.replace(
            self.name, self._entries(bookings), ["row_id", self.key], scanned=True
        )

    def update(self, transaction: Transaction, delta: Delta) -> DataFrame:
        """Apply `delta` and return the old and new keys of the changed rows."""
        partitions = transaction.partitions_of(self.name, delta.row_ids)
        existing_rows = transaction.read(self.name, partitions)
        new_rows = self.as_stored(transaction)._entries(delta.rows)
        affected_keys = (
            delta.replaced.members(existing_rows).union(new_rows).select(self.key)
        )
        keys, _ = run_in_parallel(
            transaction.spark,
            lambda: transaction.hold_keys(affected_keys),
            lambda: transaction.amend(
                self.name, partitions, new_rows, keep=delta.replaced.others
            ),
        )
        return keys

    def rows_of(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Read rows matching `keys` with the raw table's schema. Evaluating an omitted column raises an error."""
        return self.as_stored(snapshot)._as_raw(snapshot.rows_of(self.name, keys))

    def read(
        self, snapshot: Snapshot, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all rows, or only the given `partitions`, with the raw table's schema."""
        return self.as_stored(snapshot)._as_raw(snapshot.read(self.name, partitions))

    def _as_raw(self, df: DataFrame) -> DataFrame:
        missing_columns = {
            field.name: f"cast(raise_error('{self.name} lacks {field.name}') AS {field.dataType.simpleString()})"
            for field in StructType.fromDDL(BOOKINGS)
            if field.name not in self.kept
        }
        return project(df, *self.kept, **missing_columns)

    def _entries(self, bookings: DataFrame) -> DataFrame:
        non_key_columns = [column for column in self.kept if column != self.key]
        return project(bookings, *non_key_columns, **{self.key: self.key_sql}).filter(
            f"{self.key} IS NOT NULL"
        )


BY_BOOKING = Extract(
    "rows_by_booking", "booking_id", clean_id("booking_id"), "booking_id user_id"
)
BY_CUSTOMER = Extract(
    "rows_by_customer",
    "customer_id",
    clean_id("user_id"),
    f"{_BASE_COLUMNS} {' '.join(SOURCE_COLUMNS)} discount_applied event_name",
)
BY_VENUE = Extract(
    "rows_by_venue",
    "booked_venue_id",
    clean_id("venue_id"),
    f"""{_BASE_COLUMNS} {_PASS_COLUMNS} venue_id venue_name venue_type venue_city venue_state user_country venue_pricing_tier
    venue_capacity seating_section screen_number latitude longitude""",
)
BY_TITLE = Extract(
    "rows_by_title",
    "movie_title",
    clean_id("event_name"),
    f"""{_BASE_COLUMNS} event_name genre event_language certification duration_minutes ticket_type venue_id venue_name
    venue_city""",
)
BY_PASS = Extract(
    "rows_by_pass",
    "pass_subscription_id",
    clean_id("pass_subscription_id"),
    f"""{_BASE_COLUMNS} {_PASS_COLUMNS} restaurant_instant_discount venue_id booking_time ticket_type ticket_base_amount snack_amount
    payment_method source_file""",
)
BY_DAY = Extract(
    "rows_by_day",
    "booking_date",
    "booking_date",
    f"""{_BASE_COLUMNS} {_PASS_COLUMNS} restaurant_instant_discount booking_status payment_status discount_applied convenience_fee
    venue_id venue_capacity""",
)
EXTRACTS = (BY_BOOKING, BY_CUSTOMER, BY_VENUE, BY_TITLE, BY_PASS, BY_DAY)
