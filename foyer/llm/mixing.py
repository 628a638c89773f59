"""Mix sources to target weights by upsampling and downsampling their documents, entirely in Spark SQL."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from foyer.llm.frames import (
    unique_column_name,
    settle,
    deterministic_uniform,
    with_struct_fields,
    word_count,
)


def with_token_counts(docs: DataFrame) -> DataFrame:
    """Add `size`, the number of whitespace-separated tokens (0 for null or empty text)."""
    return docs.withColumn("size", word_count("text"))


def compute_source_sizes(sized_docs: DataFrame) -> DataFrame:
    """Return one (source, source_size) row per source. Null is treated as its own source."""
    return sized_docs.groupBy("source").agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size")
    )


def with_round_robin_weights(
    sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Add `weight` by assigning `weights` round-robin to the sources in code point order, nulls last.

    There may be as many sources as web hosts, so rows are numbered in parallel within range partitions, and only the
    per-partition counts go through a global window. The partitions are materialized first because Spark would
    otherwise sample different range boundaries on each evaluation.
    """
    partition_col = unique_column_name(sources, "_range")
    offset_col = unique_column_name(sources, "_start")
    sort_order = asc_nulls_last("source")
    partitioned = settle(
        sources.repartitionByRange(sort_order).withColumn(
            partition_col, spark_partition_id()
        )
    )
    preceding_count = F.sum("count").over(Window.orderBy(partition_col)) - col("count")
    offsets = (
        partitioned.groupBy(partition_col)
        .count()
        .select(partition_col, preceding_count.alias(offset_col))
    )
    row_index = (
        col(offset_col)
        + row_number().over(Window.partitionBy(partition_col).orderBy(sort_order))
        - 1
    )
    weight = lit(list(map(float, weights)))[(row_index % len(weights)).cast("int")]
    return (
        partitioned.join(offsets, partition_col)
        .withColumn("weight", weight)
        .drop(partition_col, offset_col)
    )


def compute_sampling_rates(
    sources: DataFrame, budget_share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute (source, source_size, target, rate) from one (source, source_size, weight) row per source.

    The budget, `budget_share` times the total token count, is allocated by weight. Each target is capped at `max_rate`
    times its source's size, and the excess is redistributed by weight until no source exceeds its cap. Sources with
    no tokens or without a positive weight get a target and rate of 0.
    """
    weight = greatest(col("weight"), lit(0.0))
    limit = col("source_size") * float(max_rate)
    source_limits = settle(
        sources.select(
            "source", "source_size", weight.alias("weight"), limit.alias("limit")
        )
    )
    allocation = col("weight") * _solve_tokens_per_weight(source_limits, budget_share)
    rate = when(
        col("source_size") > 0,
        least(allocation / col("source_size"), lit(float(max_rate))),
    )
    target = least(allocation, "limit")
    return source_limits.select(
        "source",
        "source_size",
        target.alias("target"),
        rate.otherwise(0.0).alias("rate"),
    )


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add the source's `source_size`, `target` and `rate`, plus `copies`, the document's count in the mix.

    `copies` is floor(rate), plus one with probability equal to the rate's fractional part. Sampling hashes `seed` and
    `doc_id` (or the text if the id is null), so it is consistent across reruns and duplicate rows. Sources missing
    from `rates` get 0 copies. Spark broadcasts the materialized rates if their measured size allows, and otherwise
    splits the skewed join partitions of hot sources.
    """
    temp_col = unique_column_name(docs, "_rate")
    rate_structs = rates.select(
        struct("source", "source_size", "target", "rate").alias(temp_col)
    )
    joined = docs.join(
        rate_structs, col("source").eqNullSafe(col(temp_col)["source"]), "left"
    )
    with_rates = with_struct_fields(joined, col(temp_col).dropFields("source")).drop(
        temp_col
    )

    hash_key = coalesce(
        col("doc_id").cast("string"), *(["text"] if "text" in docs.columns else [])
    )
    rate = coalesce("rate", lit(0.0))
    return with_rates.withColumn(
        "copies",
        floor(rate)
        + (deterministic_uniform(lit(seed), hash_key) < rate % 1).cast("long"),
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate rows according to `with_copy_counts`, preserving their columns. Empty input produces empty output."""
    row = struct("*").alias("row")
    copy_counts = with_copy_counts(
        docs.select("doc_id", "source", "text", row), rates, seed
    )
    return copy_counts.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _solve_tokens_per_weight(source_limits: DataFrame, budget_share: float) -> float:
    """Solve for the number of tokens allocated per unit of weight to uncapped sources.

    Each iteration runs one aggregation that redistributes the remaining budget among the uncapped sources. This is
    Newton's method on a concave, piecewise linear function: it never overshoots, and converges exactly once no
    additional source reaches its cap.
    """
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("limit") < col("weight") * tokens_per_weight
        remaining = F.sum("source_size") * float(budget_share) - F.sum(
            when(is_capped, col("limit")).otherwise(0.0)
        )
        estimate_expr = try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        num_capped, next_estimate = source_limits.select(
            count_if(is_capped), estimate_expr
        ).first()
        if num_capped <= prev_num_capped or next_estimate is None:
            return tokens_per_weight
        tokens_per_weight = next_estimate
        prev_num_capped = num_capped
