"""Customer version history as a type 2 slowly changing dimension (SCD2).

A version is valid from `effective_date` (inclusive) to `expiry_date` (exclusive). All windows here run over one row
per customer and day or batch, so partitions stay small even for a skewed account with a third of all bookings.
"""

from collections.abc import Mapping
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame

from foyer.functions.conditions import case_when_label
from foyer.functions.customers import loyalty_tier
from foyer.functions.dates import OPEN_END_DATE, day
from foyer.functions.keys import surrogate_key
from foyer.functions.numbers import float_mean
from foyer.functions.text import quoted, string_array_literal
from foyer.operators.dimensions.customers import (
    ATTRIBUTES,
    INITIAL_LOAD,
    NEW_CUSTOMER,
    with_age_and_tier,
    extract_customer_profiles,
    build_initial_versions,
    compute_running_totals,
)
from foyer.operators.frames import aggregate, assign, project
from foyer.operators.joins import lookup_join
from foyer.operators.ordering import first_row_per_key, over, running_total

# Maps each tracked attribute to its change reason. If several attributes change, the first determines the reason.
TRACKED_CITY_ATTRIBUTES = MappingProxyType({"customer_city": "CITY_CHANGED"})

# Ordered from lowest to highest.
SEGMENTS = ("New", "Regular", "VIP")

CUSTOMER_DAY_KEY = ("customer_id", "booking_date")
VERSION_KEY = ("customer_id", "version_number")
DATE_WINDOW = over(["customer_id"], "booking_date")
BATCH_WINDOW = over(["customer_id"], "batch_no")
VERSION_WINDOW = over(["customer_id"], "version_number")

# SCD2 columns derived from a version's `number`, `reason` and `ends` (its end date, null if still current).
_VERSION_EXPRESSIONS = {
    "customer_version_key": surrogate_key("customer_id", "number"),
    "version_number": "number",
    "expiry_date": f"coalesce(ends, {OPEN_END_DATE})",
    "is_current": "ends IS NULL",
    "change_reason": "reason",
}


def extract_tracked_attributes(
    bookings: DataFrame, tracked: Mapping[str, str] = TRACKED_CITY_ATTRIBUTES
) -> DataFrame:
    """Extract the customer's tracked attributes as of the booking date from each raw row."""
    return extract_customer_profiles(bookings).select(
        *CUSTOMER_DAY_KEY, *tracked, "loaded_at", "row_id"
    )


def build_daily_snapshots(
    bookings: DataFrame, tracked: Mapping[str, str] = TRACKED_CITY_ATTRIBUTES
) -> DataFrame:
    """Build one snapshot of the tracked attributes per customer and booking date."""
    return deduplicate_customer_days(extract_tracked_attributes(bookings, tracked))


def deduplicate_customer_days(snapshots: DataFrame) -> DataFrame:
    """Keep the last loaded row per customer and booking date."""
    return first_row_per_key(snapshots, CUSTOMER_DAY_KEY, "loaded_at DESC, row_id DESC")


def build_version_history(
    snapshots: DataFrame, tracked: Mapping[str, str] = TRACKED_CITY_ATTRIBUTES
) -> DataFrame:
    """Build one version per run of consecutive snapshots with equal attributes; A -> B -> A yields three versions."""
    return project(
        _with_change_reason(snapshots, tracked).filter("change_reason IS NOT NULL"),
        "customer_id",
        f"row_number() {DATE_WINDOW} AS version_number",
        *tracked,
        effective_date="booking_date",
        expiry_date=f"coalesce(lead(booking_date) {DATE_WINDOW}, {OPEN_END_DATE})",
        is_current=f"lead(booking_date) {DATE_WINDOW} IS NULL",
        change_reason="change_reason",
    )


def customer_history(
    bookings: DataFrame, tracked: Mapping[str, str] = TRACKED_CITY_ATTRIBUTES
) -> DataFrame:
    """Rebuild the full history of every customer from raw rows."""
    return build_version_history(build_daily_snapshots(bookings, tracked), tracked)


def build_segment_history(bookings: DataFrame) -> DataFrame:
    """Build a history that tracks both segment and city, with the previous segment and the direction of change.

    A change from or to an unknown segment is neither an upgrade nor a downgrade. If segment and city change on the
    same day, the segment determines the change reason and `city_changed` flags the move.
    """
    versions = project(
        customer_history(
            bookings, {"user_segment": "SEGMENT_CHANGED", **TRACKED_CITY_ATTRIBUTES}
        ),
        "*",
        previous_segment=f"lag(user_segment) {VERSION_WINDOW}",
        city_changed=f"version_number > 1 AND customer_city IS DISTINCT FROM lag(customer_city) {VERSION_WINDOW}",
    )
    rank, previous_rank = (
        f"nullif(array_position({string_array_literal(SEGMENTS)}, {prefix}_segment), 0)"
        for prefix in ("user", "previous")
    )
    direction = case_when_label(
        {
            "SEGMENT_UPGRADED": f"{rank} > {previous_rank}",
            "SEGMENT_DOWNGRADED": f"{rank} < {previous_rank}",
        }
    )
    return assign(versions, change_reason=f"coalesce({direction}, change_reason)")


def versioned_customers(bookings: DataFrame) -> DataFrame:
    """Build the customer dimension with a new version for each city change, using the schema of `dim_customer`.

    A version describes the customer as of its last booking date, so the tier and pass flag carry over after a move.
    Ties on load time are broken by file name, since uploads can arrive out of order.
    """
    profiles = extract_customer_profiles(bookings, "source_file AS file_name")
    deduplicated = first_row_per_key(
        profiles, CUSTOMER_DAY_KEY, "loaded_at DESC, file_name DESC, row_id DESC"
    )
    snapshots = _with_change_reason(
        deduplicated.join(
            compute_running_totals(profiles, "booking_date"), list(CUSTOMER_DAY_KEY)
        ),
        TRACKED_CITY_ATTRIBUTES,
    )
    snapshots = project(
        snapshots,
        "*",
        number=f"int(count(change_reason) {DATE_WINDOW})",
        begins=f"max(if(change_reason IS NULL, NULL, booking_date)) {DATE_WINDOW}",
        reason=f"last(change_reason, true) {DATE_WINDOW}",
        ends=f"lead(booking_date) {DATE_WINDOW}",
        moves_on=f"lead(change_reason) {DATE_WINDOW} IS NOT NULL",
    )
    latest_per_version = with_age_and_tier(
        snapshots.filter("moves_on OR ends IS NULL"), "bookings_so_far"
    )
    return build_initial_versions(
        latest_per_version, "begins", INITIAL_LOAD, **_VERSION_EXPRESSIONS
    )


def merge_versions(
    current: DataFrame,
    staged: DataFrame,
    profiles: DataFrame,
    tracked: Mapping[str, str] = TRACKED_CITY_ATTRIBUTES,
) -> DataFrame:
    """The dimension rows to upsert by (customer_id, version_number) for any number of staged batches.

    `current` holds the current versions of the staged customers, and `booked` all their `customer_rows` so far, with
    a null `batch_no` for those before the staged batches. A new version takes its tier and pass flag from these.

    The outcome is that of merging the batches one after the other. A staged row older than anything already seen of
    its customer is late and ignored, so that published history never changes; `customer_history` is the way to take
    such rows into account.
    """
    staged = staged.drop("has_pass_subscription").join(
        compute_running_totals(profiles, "batch_no"), ["customer_id", "batch_no"]
    )
    staged = assign(
        staged, loyalty_tier=loyalty_tier("user_lifetime_value", "bookings_so_far")
    )
    candidates = project(
        staged,
        "batch_no",
        "customer_id",
        *ATTRIBUTES,
        last_booking_date="booking_date",
        effective_date="booking_date",
    )
    # The stored version has a null batch number, so it sorts before all batches.
    timeline = current.unionByName(candidates, allowMissingColumns=True)
    timeline = project(
        timeline, "*", seen=f"max(last_booking_date) {BATCH_WINDOW}"
    ).filter("last_booking_date = seen")
    timeline = project(
        timeline,
        "*",
        reason=f"coalesce(change_reason, {_change_reason(tracked, BATCH_WINDOW, NEW_CUSTOMER)})",
        last_seen="max(seen) OVER (PARTITION BY customer_id)",
        seen_before=f"lag(seen) {BATCH_WINDOW}",
    )
    versions = project(
        timeline.filter("reason IS NOT NULL"),
        "*",
        number=f"coalesce(first(version_number) {BATCH_WINDOW}, 1) + row_number() {BATCH_WINDOW} - 1",
        ends=f"lead(effective_date) {BATCH_WINDOW}",
        seen_until_end=f"lead(seen_before) {BATCH_WINDOW}",
    )
    overrides = {
        "customer_key": surrogate_key("customer_id"),
        "last_booking_date": "coalesce(seen_until_end, last_seen)",
        **_VERSION_EXPRESSIONS,
    }
    return project(
        versions,
        **{column: overrides.get(column, column) for column in current.columns},
    )


def get_versions_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return each customer's version valid on `as_of_date`, along with their current version number and city."""
    latest_first_window = over(["customer_id"], "version_number DESC")
    versions = project(
        history,
        *VERSION_KEY,
        "customer_city",
        "effective_date",
        "expiry_date",
        current_version=f"first(version_number) {latest_first_window}",
        current_city=f"first(customer_city) {latest_first_window}",
    )
    effective_versions = versions.filter(
        f"effective_date <= {day(as_of_date)} AND {day(as_of_date)} < expiry_date"
    )
    return project(
        effective_versions,
        "*",
        city_differs="customer_city IS DISTINCT FROM current_city",
    )


def with_customer_version(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add `version_number` and `version_city` as of each booking date, plus the customer's `current_city`.

    Version numbers are assigned to each daily snapshot, which turns the usual date range join into an equi-join.
    """
    versions = project(
        _with_change_reason(snapshots, TRACKED_CITY_ATTRIBUTES),
        *CUSTOMER_DAY_KEY,
        version_number=f"int({running_total('if(change_reason IS NULL, 0, 1)', ['customer_id'], 'booking_date')})",
        version_city="customer_city",
        current_city="max_by(customer_city, booking_date) OVER (PARTITION BY customer_id)",
    )
    return lookup_join(facts, versions, CUSTOMER_DAY_KEY)


def summarize_city_moves(history: DataFrame) -> DataFrame:
    """Aggregate moves by city pair, including customer counts, return moves and the average days before moving."""
    moves = project(
        history,
        "customer_id",
        "effective_date",
        from_city=f"lag(customer_city) {VERSION_WINDOW}",
        to_city="customer_city",
        days_stayed=f"datediff(effective_date, lag(effective_date) {VERSION_WINDOW})",
        is_return="version_number > min(version_number) OVER (PARTITION BY customer_id, customer_city)",
    )
    return aggregate(
        moves.filter("from_city != to_city"),
        ["from_city", "to_city"],
        moves="count(*)",
        customers="count(DISTINCT customer_id)",
        return_moves="count_if(is_return)",
        avg_days_before_move=float_mean("days_stayed"),
        first_move_date="min(effective_date)",
        last_move_date="max(effective_date)",
    )


def _with_change_reason(snapshots: DataFrame, tracked: Mapping[str, str]) -> DataFrame:
    return project(
        snapshots, "*", change_reason=_change_reason(tracked, DATE_WINDOW, INITIAL_LOAD)
    )


def _change_reason(tracked: Mapping[str, str], window: str, initial_reason: str) -> str:
    """Build a window expression that returns the change reason if a row starts a new version, and null otherwise."""
    change_conditions = {
        reason: f"{column} IS DISTINCT FROM lag({column}) {window}"
        for column, reason in tracked.items()
    }
    return f"if(row_number() {window} = 1, {quoted(initial_reason)}, {case_when_label(change_conditions)})"
