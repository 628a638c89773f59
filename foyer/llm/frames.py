"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

from foyer.llm.words import WORD_PATTERN
from foyer.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, directory: str | None = None) -> DataFrame:
    """Materialize `df` to shared storage, under `directory` if given, and let Spark clean up upstream shuffle files.

    Downstream steps read the materialized table, so losing an executor only requires retrying its running tasks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, directory)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a narrow table that grows with the corpus, to avoid sorting the text side."""
    return df.hint("shuffle_hash")


def skew_join_totals(df: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Inner join `df` with the aggregate `totals` on an integer `key` that may be heavily skewed.

    Adaptive query execution only splits a hot key if the join does not share its partitioning with an aggregation.
    Joining on the key's bitwise complement forces a separate partitioning.
    """
    return df.join(
        hint_shuffle_hash(totals.withColumnRenamed(key, "_key")),
        expr(f"~{key} = ~_key"),
    ).drop("_key")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash `seeds` to a uniform value in [0, 1) that is reproducible across task retries and reruns."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def word_count(text_col: str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return regexp_count(coalesce(text_col, lit("")), lit(WORD_PATTERN)).cast("long")
