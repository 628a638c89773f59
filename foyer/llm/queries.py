"""Predefined jobs that take (spark, data_dir), run one corpus operator over a full table and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from foyer.llm import mixing
from foyer.llm.decontamination import find_overlaps
from foyer.llm.frames import settle
from foyer.llm.inputs import read_table
from foyer.llm.language import fit_language_model, identify_language
from foyer.llm.near_duplicates import find_near_duplicate_groups
from foyer.llm.quality_ranking import (
    Ranker,
    fit_ranker,
    flag_above_quantile,
    score_quality,
)
from foyer.llm.quality_rules import fit_label_model, predict_quality
from foyer.llm.repeats import remove_repeated_spans
from foyer.llm.secrets import scan_secrets
from foyer.llm.sharding import pack_shards
from foyer.llm.signals import with_signals
from foyer.llm.url_filter import ALLOW, BLOCK, filter_urls

SHARDS = 16
# (host, path, verdict)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one kept from each group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )
    return groups.drop("text_hash")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, and report the matched item count and longest overlap."""
    overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps.selectExpr(
        "doc_id",
        "size(overlaps) > 0 AS contaminated",
        "size(array_distinct(overlaps.item_id)) AS n_items",
        "nvl(array_max(overlaps.n_words), 0) AS longest_overlap",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-matched secrets, plus the spans of all its secrets."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    secrets = col("secrets")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter(secrets, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(
        format_spans(F.filter(secrets, lambda span: span.kind != "entropy")), 256
    )
    counts = map(count_secrets, ("assign", "access", "hex"))
    return scanned.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def best_fit_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of similar byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", expr("crc32(nvl(text, ''))")
    )
    packed = pack_shards(docs, shards=SHARDS)
    return packed.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def pairwise_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a quality ranker trained on 80% of the labels and flag those meeting the quantile cutoff."""
    docs = read_table(spark, data_dir, "documents")
    scores = settle(
        score_quality(docs, train_quality_ranker(spark, docs, data_dir)).select(
            "doc_id", "score"
        )
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return flag_above_quantile(scores).select(
        "doc_id", _is_ranker_holdout(), "score", predicted, "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 13+ words and return each document's removed word count and remaining text digest."""
    cleaned = remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def weak_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main signals and verdict from the label model. Short or repetitive texts always fail."""
    signals = settle(
        with_signals(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        ).drop("text")
    )
    predictions = predict_quality(signals, fit_label_model(signals))
    flagged = predictions.withColumn(
        "base_failed", expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdict_exprs = (
        "base_failed",
        "kept AND NOT base_failed AS kept",
        "quality_probability",
    )
    return flagged.selectExpr(
        "doc_id",
        *count_cols,
        *verdict_exprs,
        "array_join(objections, ',') AS objections",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with round-robin source weights of 1, 2, 3."""
    sized_docs = settle(
        mixing.with_token_counts(read_table(spark, data_dir, "documents")).select(
            "doc_id", "source", "size"
        )
    )
    copy_counts = mixing.with_copy_counts(
        sized_docs, compute_round_robin_rates(sized_docs)
    )
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def codeword_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    predictions = identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


JOBS = (
    minhash_near_duplicates,
    benchmark_contamination,
    secret_scan,
    best_fit_shards,
    pairwise_quality,
    url_verdicts,
    repeated_passages,
    weak_quality_rules,
    source_mix,
    codeword_languages,
)


def train_quality_ranker(spark: SparkSession, docs: DataFrame, data_dir: str) -> Ranker:
    """Train a quality ranker on `docs`, excluding the held-out labels."""
    return fit_ranker(
        docs, read_table(spark, data_dir, "labels").filter(~_is_ranker_holdout())
    )


def compute_round_robin_rates(sized_docs: DataFrame) -> DataFrame:
    """Compute sampling rates for round-robin source weights of 1, 2, 3, with the full token budget and a 3x cap."""
    return mixing.compute_sampling_rates(
        mixing.with_round_robin_weights(mixing.compute_source_sizes(sized_docs))
    )


def _is_ranker_holdout() -> Column:
    return _in_fold(0, folds=5).alias("held_out")


def _in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold
