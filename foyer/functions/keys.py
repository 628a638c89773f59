"""Deterministic keys and ids, derived from business keys so that they are stable across jobs and reruns."""

from foyer.functions.text import quoted


def surrogate_key(business_key: str, *qualifiers: str) -> str:
    """Generate a 64-bit surrogate key for BI tools, or null if the business key is null.

    The jobs themselves join on business keys, so a hash collision cannot affect their metrics.
    """
    return f"if({business_key} IS NULL, NULL, xxhash64({', '.join([business_key, *qualifiers])}))"


def digest_id(prefix: str, text: str, length: int) -> str:
    """Build an id from `prefix` and the first `length` uppercase hex digits of the text's MD5 hash."""
    return f"concat({quoted(prefix)}, upper(substr(md5({text}), 1, {length})))"
