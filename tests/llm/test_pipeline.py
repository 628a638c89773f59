"""Test the pipeline on a synthetic corpus with injected low-quality text, duplicates and benchmark passages."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from foyer.llm.frames import settle
from foyer.llm.inputs import SCHEMAS, read_table
from foyer.sources.scratch import get_checkpoint_folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents,
    replace_random_words,
    generate_corrupted_text,
    generate_words,
    with_conflicting_columns,
)
from tests.support.checks import values
from tests.support.rows import write_parquet

CLEAN = range(150)
JUNK = range(150, 190)
COPIES = range(190, 210)
LEAKS = range(210, 215)


def write_tables(folder, **rows_by_table):
    for table, schema in SCHEMAS.items():
        write_parquet(folder / f"{table}.parquet", schema, rows_by_table.get(table, []))
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = Random(1)
    benchmark_item = generate_words(rng, 30)
    clean_docs = [generate_words(rng, rng.randint(120, 300)) for _ in CLEAN]
    texts = [
        *map(" ".join, clean_docs),
        *(generate_corrupted_text(rng, 200) for _ in JUNK),
    ]
    texts += [
        " ".join(replace_random_words(rng, clean_docs[doc_id % 7], doc_id % 2))
        for doc_id in COPIES
    ]
    texts += [
        " ".join(
            generate_words(rng, 150) + replace_random_words(rng, benchmark_item, 2)
        )
        for _ in LEAKS
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            {"doc_id": n, "text": text, "source": ["a", "b", None][n % 3]}
            for n, text in enumerate(texts)
        ],
        labels=[
            {"doc_id": n, "quality": int(n not in JUNK)}
            for n in range(len(texts))
            if n % 4
        ],
        benchmark=[{"item_id": 0, "text": " ".join(benchmark_item)}],
    )


def test_each_stage_removes_expected_rows(spark, data_dir):
    docs = input_docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents")
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_docs.columns
        docs = settle(stage(spark, docs, data_dir))
        ids_by_stage[name] = values(docs, "doc_id")

    assert ids_by_stage["quality_classifier"] == [*CLEAN, *COPIES, *LEAKS]
    assert ids_by_stage["near_dedup"] == [*CLEAN, *LEAKS]
    assert ids_by_stage["decontamination"] == list(CLEAN)
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert Counter(values(docs, "source")) == pytest.approx(
        {"a": 25, "b": 50, None: 75}, abs=10
    )
    assert set(values(docs, "shard")) == set(range(16))
    assert_columns_unchanged(docs.collect(), but=["size", "shard"])


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [("near_dedup", 10), ("decontamination", 11), ("mixing", 11), ("sharding", 11)],
)
def test_stage_handles_edge_case_rows(spark, data_dir, name, rows_left):
    docs = make_documents(
        EDGE_CASE_TEXTS,
        [{"doc_id": None}, {"doc_id": None}, {"doc_id": 3, "text": "one"}],
    )
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).count() == rows_left
    )


def test_quality_stage_keeps_edge_case_rows_when_all_labels_are_positive(
    spark, data_dir
):
    assert (
        corpus_pipeline.filter_quality(
            spark, make_documents(EDGE_CASE_TEXTS * 2, [{"doc_id": None}]), data_dir
        ).count()
        == 17
    )


def test_run_checkpoints_one_table_per_stage(spark, data_dir):
    checkpoint_dir = Path(get_checkpoint_folder(spark))
    existing_markers = set(checkpoint_dir.glob("*/*/_SUCCESS"))
    shards = corpus_pipeline.run(spark, data_dir)

    assert len(set(checkpoint_dir.glob("*/*/_SUCCESS")) - existing_markers) == len(
        corpus_pipeline.STAGES
    )
    assert set(values(shards, "doc_id")) <= set(CLEAN)
    assert set(values(shards, "shard")) == set(range(16))


def test_empty_tables_produce_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
