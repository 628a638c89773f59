"""Turn raw documents into training shards: filter by quality, deduplicate, decontaminate, mix and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and processes the full
output of the previous stage. Every stage handles texts of any length without truncation, passes extra columns through,
and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from foyer.llm.decontamination import decontaminate
from foyer.llm.frames import settle
from foyer.llm.inputs import read_table
from foyer.llm.mixing import mix_sources, with_token_counts
from foyer.llm.near_duplicates import drop_near_duplicates
from foyer.llm.quality_ranking import drop_low_quality
from foyer.llm.queries import SHARDS, compute_round_robin_rates, train_quality_ranker
from foyer.llm.sharding import pack_shards
from foyer.sources.scratch import working_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the pairwise ranker scores below the quantile threshold.

    Null text is scored as empty text, and ties at the threshold are kept. All rows are kept unless both positive and
    negative labels are present.
    """
    return drop_low_quality(docs, train_quality_ranker(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    One row is kept per id. Documents without words and rows with a null id are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Each row is checked by its text; null text never matches."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target share of words.

    Null counts as a separate source, sources without words are excluded, and duplicate rows are sampled equally often.
    """
    return mix_sources(docs, compute_round_robin_rates(with_token_counts(docs)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows into shards of nearly equal byte size, adding or replacing the `size`, `shard` and `slot` columns.

    Identical texts, including nulls, go to the same shard, and each duplicate gets its own slot.
    """
    return pack_shards(docs, shards=SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each result is materialized in the shared checkpoint directory, then the stage's working tables are removed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with working_tables(spark) as results:
            docs = settle(stage(spark, docs, sf_dir), results)
    return docs
