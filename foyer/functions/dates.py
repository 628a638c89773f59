"""Date and timestamp helpers."""

from datetime import UTC, date, datetime

# Sentinel expiry date for the current version of a record.
OPEN_END_DATE = "DATE '9999-12-31'"


def day(value: date) -> str:
    """Format `value` as a SQL date literal."""
    return f"DATE '{value.isoformat()}'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all warehouse timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> str:
    """Format `value` as a SQL TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def to_utc(timestamp: str) -> str:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * unix_micros({timestamp})"


def month_start(value: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({value}, 'MONTH')"


def month_diff(start_date: str, end_date: str) -> str:
    """Count the month boundaries between two dates, so 31 January to 1 February is 1."""
    return f"(12 * (year({end_date}) - year({start_date})) + month({end_date}) - month({start_date}))"
