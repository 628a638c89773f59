"""Join helpers for skewed keys.

Adaptive query execution splits a skewed join partition across tasks only if both sides come directly from a
shuffle and no downstream operator relies on the join's partitioning. A plain equi-join against an aggregate
violates the first condition, and a subsequent aggregation on the same key violates the second. A null-safe join
gets its own partitioning, so hot keys, including null, can be split. Spark decides whether to broadcast the right
side based on its size.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foyer.operators.frames import aggregate, project


class BitSet(NamedTuple):
    """A bitmap over the nullable bigint expression `number`, with 64 consecutive values per row of `words`.

    It is much smaller than a list of the values, so Spark can broadcast it and avoid shuffling wide rows.
    """

    number: str
    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, value_expr: str) -> Self:
        """Build a bit set from the values of `value_expr` in `rows`."""
        word_index, bit_mask = _word_index_and_bit_mask(value_expr)
        return cls(
            value_expr,
            aggregate(
                project(rows, _word=word_index, _bit=bit_mask),
                ["_word"],
                _bits="bit_or(_bit)",
            ),
        )

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose `number` value is in the set."""
        return self._join(rows, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose `number` value is not in the set."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, bit_mask = _word_index_and_bit_mask(self.number)
        return rows.join(
            self.words,
            F.expr(f"{word_index} = _word AND (_bits & {bit_mask}) != 0"),
            how,
        )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup_df` to `rows` using a null-safe join."""
    return _join(rows, lookup_df, {key: key for key in keys}, how).drop(
        *map(_right_key_alias, keys)
    )


def semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], /, **key_exprs: str
) -> DataFrame:
    """Return the rows whose key is in `keys_df`. `key_exprs` overrides left-side join keys with SQL expressions."""
    return _join(
        rows, keys_df, {key: key_exprs.get(key, key) for key in keys}, "left_semi"
    )


def anti_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], /, **key_exprs: str
) -> DataFrame:
    """Return the rows whose key is not in `keys_df`. See `semi_join` for `key_exprs`."""
    return _join(
        rows, keys_df, {key: key_exprs.get(key, key) for key in keys}, "left_anti"
    )


def filter_by_hash(
    rows: DataFrame, keys_df: DataFrame, how: str, /, **key_exprs: str
) -> DataFrame:
    """Filter like `semi_join` ("left_semi") or `anti_join` ("left_anti") on all columns of `keys_df`.

    Rows are joined on a hash of the keys, then checked for key equality. A broadcast with a single numeric join key
    uses only the memory it needs, while any other allocates a full page of up to 64 MB regardless of row count.
    """
    dtypes = dict(rows.dtypes)
    left_keys = {key: key_exprs.get(key, key) for key in keys_df.columns}
    right_keys_sql = ", ".join(
        f"try_cast({_right_key_alias(key)} AS {dtypes[key]})" for key in left_keys
    )
    # Wrapping the comparisons in an array prevents Spark from extracting them as join keys.
    equality_checks = ", ".join(
        f"{expr} <=> {_right_key_alias(key)}" for key, expr in left_keys.items()
    )
    condition = f"xxhash64({', '.join(left_keys.values())}) = xxhash64({right_keys_sql}) AND array_min(array({equality_checks}))"
    return rows.join(
        keys_df.toDF(*map(_right_key_alias, left_keys)), F.expr(condition), how
    )


def _join(
    rows: DataFrame, right_df: DataFrame, key_exprs: Mapping[str, str], how: str
) -> DataFrame:
    value_columns = (
        [column for column in right_df.columns if column not in key_exprs]
        if how in ("left", "inner")
        else []
    )
    aliased_df = right_df.selectExpr(
        *[f"{key} AS {_right_key_alias(key)}" for key in key_exprs], *value_columns
    )
    return rows.join(
        aliased_df,
        F.expr(
            " AND ".join(
                f"{expr} <=> {_right_key_alias(key)}" for key, expr in key_exprs.items()
            )
        ),
        how,
    )


def _word_index_and_bit_mask(value_expr: str) -> tuple[str, str]:
    # Map null to a sentinel word index outside the range of any shifted bigint.
    return (
        f"coalesce(shiftright({value_expr}, 6), {2**60}L)",
        f"shiftleft(1L, int(coalesce({value_expr}, 0) & 63))",
    )


def _right_key_alias(key: str) -> str:
    return f"_other_{key}"
