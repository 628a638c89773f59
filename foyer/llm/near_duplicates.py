"""Group near-duplicate documents using MinHash LSH with tensored banding.

1. Sketch each text, and represent documents with identical shingle sets by the one with the smallest id.
2. Pair half-keys to form the LSH table keys, first dropping half-keys that occur in only one set.
3. Verify each set exactly against the bucket representatives (`head`) that it collides with most often.
4. Resolve the few buckets that still span multiple groups with `link_remaining`, which finds all remaining links.

No step generates all pairs within a bucket or collects a bucket into a single task, and bucket sizes are not capped.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from foyer.llm.frames import (
    skew_join_totals,
    hint_shuffle_hash,
    settle,
    with_struct_fields,
)
from foyer.llm.set_links import link_remaining, merge_groups, verify_pairs
from foyer.llm.shingles import TensoredBanding, shingle_set, sketch

_SET_DIGEST_COLUMNS = ["set_high", "set_low"]
_MAX_INITIAL_CANDIDATES = 2


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: TensoredBanding = TensoredBanding(),
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id`, `kept` and `text_hash`.

    Two documents are linked if the Jaccard similarity of their word shingle sets, after ASCII lowercasing, is at least
    `min_percent`. `component_id` is the smallest id in the connected component, and that document is the one kept.
    A text shorter than a shingle forms a single shingle; null or blank texts have none and are never linked.

    Rows are deduplicated by id, keeping the text with the smallest `text_hash`. Rows with a null id are excluded, and
    other columns are ignored. Texts are never truncated. Empty input produces empty output.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must lie between 1 and 100, and a shingle needs a word"
        )
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    raw_sketches = with_struct_fields(
        texts, sketch("text", shingle_words, banding)
    ).drop("text")
    sketches = settle(_first_row_per_key(raw_sketches, ["doc_id"], "text_hash"))
    unique_sketches = settle(
        _first_row_per_key(
            sketches.filter("n_shingles > 0"), _SET_DIGEST_COLUMNS, "doc_id"
        )
    )

    members = settle(_get_bucket_members(unique_sketches))
    candidates = unique_sketches.join(
        hint_shuffle_hash(members.select("doc_id").distinct()), "doc_id"
    ).select("doc_id", "text_hash")
    candidate_texts = _first_row_per_key(
        texts.join(hint_shuffle_hash(candidates), candidates.columns),
        candidates.columns,
        "doc_id",
    )
    shingle_sets = settle(
        with_struct_fields(candidate_texts, shingle_set("text", shingle_words)).drop(
            "text", "text_hash"
        )
    )

    links = verify_pairs(_top_candidate_pairs(members), shingle_sets, min_percent)
    groups = merge_groups(shingle_sets.selectExpr("doc_id", "doc_id AS group"), links)
    groups = link_remaining(
        groups, shingle_sets, _find_ids_in_mixed_buckets(members, groups), min_percent
    )
    return _label_documents(sketches, unique_sketches, groups)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: TensoredBanding = TensoredBanding(),
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups` and all rows with a null id, preserving columns."""
    kept_keys = (
        find_near_duplicate_groups(docs, shingle_words, min_percent, banding)
        .filter("kept")
        .select("doc_id", "text_hash")
    )
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    deduplicated = _first_row_per_key(
        keyed_docs.join(hint_shuffle_hash(kept_keys), kept_keys.columns),
        kept_keys.columns,
        "doc_id",
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _first_row_per_key(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """Return the first row per key. Spark applies the limit per task before the shuffle, which mitigates key skew."""
    return (
        df.withColumn(
            "n", row_number().over(Window.partitionBy(*keys).orderBy(order_by))
        )
        .filter("n = 1")
        .drop("n")
    )


def _get_bucket_members(unique_sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, head) for LSH buckets with multiple sets; `head` is the bucket's smallest id."""
    half_keys = unique_sketches.select("doc_id", explode("half_keys").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    by_doc = (
        skew_join_totals(half_keys, shared_keys, "half")
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(half)) AS halves"))
    )
    first_halves = settle(by_doc.filter("size(halves) > 1")).select(
        "*", posexplode("halves").alias("place", "first")
    )
    pairs = first_halves.selectExpr(
        "doc_id", "first", "explode(slice(halves, place + 2, size(halves))) AS second"
    )
    bucket_keys = pairs.select(xxhash64("first", "second").alias("bucket"), "doc_id")
    id_ranges = bucket_keys.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), F.max("doc_id").alias("last")
    )
    return skew_join_totals(
        bucket_keys, id_ranges.filter("head < last").drop("last"), "bucket"
    )


def _top_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each set with the bucket representatives that it collides with in the most LSH tables."""
    collision_counts = (
        members.filter("doc_id != head").groupBy("doc_id", "head").count()
    )
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "head")
    )
    top_candidates = collision_counts.withColumn("rank", rank).filter(
        col("rank") <= _MAX_INITIAL_CANDIDATES
    )
    return top_candidates.selectExpr(
        "doc_id", "doc_id AS group", "head AS pivot", "head AS pivot_group"
    )


def _find_ids_in_mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the ids that share a bucket with a member of another group."""
    by_bucket = members.join(hint_shuffle_hash(groups), "doc_id").groupBy("bucket")
    mixed_buckets = by_bucket.agg(expr("min(group) < max(group) AS mixed")).filter(
        "mixed"
    )
    return (
        skew_join_totals(members, mixed_buckets, "bucket").select("doc_id").distinct()
    )


def _label_documents(
    sketches: DataFrame, unique_sketches: DataFrame, groups: DataFrame
) -> DataFrame:
    min_ids = skew_join_totals(
        groups, groups.groupBy("group").agg(F.min("doc_id").alias("least")), "group"
    )
    by_set = unique_sketches.join(min_ids, "doc_id", "left").selectExpr(
        *_SET_DIGEST_COLUMNS, "nvl(least, doc_id) AS least"
    )
    non_empty = sketches.filter("n_shingles > 0").join(
        hint_shuffle_hash(by_set), _SET_DIGEST_COLUMNS
    )
    labelled = non_empty.unionByName(
        sketches.filter("n_shingles = 0").withColumn("least", col("doc_id"))
    )
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "least AS component_id",
        "doc_id = least AS kept",
        "text_hash",
    )
