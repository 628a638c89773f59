"""Build CASE expressions from ordered rule tables."""

from collections.abc import Iterable, Mapping

from foyer.functions.text import quoted


def case_when(rules: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the value of the first matching (condition, value) pair."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in rules)
    return f"CASE {branches} ELSE {otherwise} END"


def case_when_label(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    rules = [(condition, quoted(label)) for label, condition in conditions.items()]
    return case_when(rules, "NULL" if otherwise is None else quoted(otherwise))


def null_as_false(condition: str) -> str:
    """Coalesce a null condition to false."""
    return f"coalesce({condition}, false)"


def at_least_two_positive(values: Iterable[str]) -> str:
    """Check whether at least two of the values are positive."""
    return "(" + " + ".join(f"if({value} > 0, 1, 0)" for value in values) + " >= 2)"
