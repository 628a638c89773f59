"""Process the raw table's change data capture (CDC) feed and deduplicate bookings to their latest version."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from foyer.functions.conditions import case_when_label, null_as_false
from foyer.functions.numbers import add_amounts
from foyer.functions.text import is_not_blank, quoted
from foyer.operators.frames import aggregate, assign, project
from foyer.operators.joins import BitSet, lookup_join, semi_join, anti_join
from foyer.operators.ordering import first_row_per_key
from foyer.sources.schemas import BOOKING_FIELDS, RAW_COLUMNS

# An update arrives as the DELETE of the old image followed by the INSERT of the new one.
IS_INSERT = "(change_action = 'INSERT')"


class Delta(NamedTuple):
    """A table changeset: delete the stored rows in `row_ids` and insert `rows`, whose ids are a subset of `row_ids`.

    `replaced` holds the subset of ids that may already exist in the table.
    """

    row_ids: DataFrame
    rows: DataFrame
    replaced: BitSet


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each row. Redelivered changes are deduplicated."""
    return first_row_per_key(changes, ["row_id"], "batch_no DESC, change_id DESC")


def get_unapplied_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return changes not in `applied` (row_id, batch_no, change_id), flagged `superseded` if it has a later one for the row."""
    latest_applied = aggregate(
        applied, ["row_id"], latest="max(struct(batch_no, change_id))"
    )
    unapplied = lookup_join(
        anti_join(changes, applied, ["change_id"]), latest_applied, ["row_id"]
    )
    return project(
        unapplied,
        "* EXCEPT (latest)",
        superseded=null_as_false("latest > struct(batch_no, change_id)"),
    )


def compute_net_changes(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Collapse the feed to one net INSERT, DELETE or UPDATE per row whose final state differs from its initial state."""
    change_counts = aggregate(
        changes, ["row_id"], change_count="count(DISTINCT change_id)"
    )
    # Semi-join first to keep the raw table's unchanged rows out of the outer join's shuffle.
    before_images = project(
        semi_join(bookings, changes, ["row_id"]), "*", existed="true"
    )
    joined = (
        get_latest_changes(changes)
        .alias("new")
        .join(before_images.alias("old"), "row_id", "left")
    )
    changed_columns_sql = ", ".join(
        f"if(new.{name} <=> old.{name}, NULL, {quoted(name)})"
        for name in BOOKING_FIELDS
    )
    diffs = project(
        joined,
        "row_id",
        net_action=case_when_label(
            {
                "UPDATE": f"existed AND {IS_INSERT}",
                "DELETE": "existed",
                "INSERT": IS_INSERT,
            }
        ),
        changed_columns=f"if(existed AND {IS_INSERT}, concat_ws(',', {changed_columns_sql}), NULL)",
        amount_delta=add_amounts(
            f"if({IS_INSERT}, new.total_amount, 0)", "-old.total_amount"
        ),
    )
    net_changes = diffs.filter(
        "net_action IS NOT NULL AND changed_columns IS DISTINCT FROM ''"
    )
    with_counts = net_changes.join(change_counts, "row_id")
    return with_counts.select(
        "row_id", "net_action", "changed_columns", "change_count", "amount_delta"
    )


def booking_versions(bookings: DataFrame) -> DataFrame:
    """Return the raw rows that have a booking id, each counted as one version of that booking."""
    return assign(
        bookings.filter(is_not_blank("booking_id")),
        booking_id="trim(booking_id)",
        versions="1L",
    )


def find_duplicate_row_ids(all_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return all row ids of the bookings in `new_rows` that have multiple rows in `all_rows`, which includes `new_rows`."""
    combined = project(all_rows, "booking_id", is_new="false").union(
        project(new_rows, "booking_id", is_new="true")
    )
    bookings = aggregate(
        combined,
        ["booking_id"],
        is_contested="bool_or(is_new) AND count_if(NOT is_new) > 1",
    )
    return semi_join(
        all_rows, bookings.filter("is_contested").hint("shuffle_hash"), ["booking_id"]
    ).select("row_id")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the last loaded row of each booking and sum `versions`. The output can be reused as input."""
    latest_expr = f"max_by(struct({', '.join(RAW_COLUMNS)}), struct(loaded_at, row_id))"
    return aggregate(
        versions, ["booking_id"], latest=latest_expr, versions="sum(versions)"
    ).select("latest.*", "versions")
