"""Text cleaning. Only U+0020 counts as a space: tabs and non-breaking spaces are part of a value."""

from collections.abc import Iterable


def quoted(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Format `values` as a SQL array literal."""
    return f"array({', '.join(map(quoted, values))})"


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether the text exactly matches one of `values`."""
    return f"{text} IN ({', '.join(map(quoted, values))})"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-space character."""
    return f"trim({text}) != ''"


def clean_id(text: str) -> str:
    """Trim surrounding spaces, returning null for blank text."""
    return f"if({is_not_blank(text)}, trim({text}), NULL)"


def extract_digits(text: str) -> str:
    """Remove all characters except the digits 0-9."""
    return f"regexp_replace({text}, '[^0-9]', '')"
