"""Measures that several marts share, for use with `summarize`."""

from foyer.functions.categories import CATEGORY_SPLITS
from foyer.functions.numbers import cast_to_total_type, sum_where
from foyer.operators.frames import DistinctCount

HIGH_RATING = 4

BOOKINGS = DistinctCount("booking_id")
CANCELLED_BOOKINGS = DistinctCount("booking_id", "is_cancelled")
RATED_BOOKINGS = DistinctCount("booking_id", "rating IS NOT NULL")
HIGHLY_RATED_BOOKINGS = DistinctCount("booking_id", f"rating >= {HIGH_RATING}")
CUSTOMERS = DistinctCount("customer_id")
# Each key has few distinct dates. Collecting them in a set alongside the totals shuffles one row per key per task.
BOOKING_DAYS = "bigint(size(collect_set(booking_date)))"

BOOKING_PERIOD = {
    "first_booking_date": "min(booking_date)",
    "last_booking_date": "max(booking_date)",
}
BOOKING_SPAN_DAYS = "datediff(last_booking_date, first_booking_date)"


def revenue_where(condition: str) -> str:
    """Return an aggregate expression that sums revenue over the rows matching `condition`."""
    return cast_to_total_type(sum_where("total_amount", condition))


CATEGORY_BOOKINGS = {
    f"{name}_bookings": DistinctCount("booking_id", condition)
    for name, condition in CATEGORY_SPLITS.items()
}
CATEGORY_REVENUES = {
    f"{name}_revenue": revenue_where(condition)
    for name, condition in CATEGORY_SPLITS.items()
}
