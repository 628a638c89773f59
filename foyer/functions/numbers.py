"""Exact arithmetic for money and rates.

Quotients stay decimal and are rounded once, half away from zero, by the final cast. Division by zero returns null.
"""

MONEY_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
PERCENT_TYPE = "decimal(5,2)"
RATING_TYPE = "decimal(3,1)"
PRECISE_RATING_TYPE = "decimal(4,2)"

# An optional sign, digits and an optional fraction: no exponent, grouping, unit or surrounding space.
PLAIN_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)\z"


def is_plain_number(text: str) -> str:
    """Check whether the text is a plain number. A cast alone would also accept '1e3' or surrounding whitespace."""
    return f"({text} RLIKE r'{PLAIN_NUMBER_PATTERN}')"


def decimal_divide(numerator: str, denominator: str) -> str:
    """Divide as decimals, keeping enough scale to round later."""
    return f"try_divide({numerator}, cast({denominator} AS {TOTAL_TYPE}))"


def ratio(numerator: str, denominator: str, result_type: str = TOTAL_TYPE) -> str:
    """Return the quotient, rounded to `result_type`."""
    return f"cast({decimal_divide(numerator, denominator)} AS {result_type})"


def float_ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient as a double."""
    return f"try_divide(cast({numerator} AS double), cast({denominator} AS double))"


def percent(part: str, total: str, result_type: str = TOTAL_TYPE) -> str:
    """Return `part` as a percentage of `total`."""
    return ratio(f"100 * ({part})", total, result_type)


def capped_percent(part: str, total: str) -> str:
    """Return a percentage capped at 100. Nulls are preserved, whereas `least` would turn them into 100."""
    percentage = percent(part, total)
    return f"if({percentage} > 100, 100, {percentage})"


def mean(value: str, result_type: str = MONEY_TYPE) -> str:
    """Aggregate to a rounded mean. Spark's `avg` rounds to six decimal places, which would cause double rounding."""
    return ratio(f"sum({value})", f"count({value})", result_type)


def float_mean(value: str) -> str:
    """Aggregate to an unrounded mean, using an exact sum so that the result is independent of row order."""
    return float_ratio(f"sum({value})", f"count({value})")


def sum_or_zero(value: str) -> str:
    """Sum across rows, returning 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def sum_where(value: str, condition: str) -> str:
    """Sum across rows, counting non-matching rows as 0. Returns null only if every row matches and has a null value."""
    return f"sum(if({condition}, {value}, 0))"


def cast_to_total_type(amount: str) -> str:
    """Cast the amount to the decimal type used for all monetary totals."""
    return f"cast({amount} AS {TOTAL_TYPE})"


def add_amounts(*amounts: str) -> str:
    """Add the amounts within a row, treating nulls as 0."""
    return cast_to_total_type(
        " + ".join(f"coalesce({amount}, 0)" for amount in amounts)
    )
