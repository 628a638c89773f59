"""Test the built-in corpus jobs on the sample tables against reference SQL, plain Python and held-out labels."""

import zlib
from collections import Counter

import duckdb
import pytest

from foyer.llm import queries, statements
from foyer.llm.__main__ import main
from foyer.llm.inputs import SCHEMAS, read_table
from foyer.sources.inputs import input_path
from tests.llm import test_mixing, test_quality_rules
from tests.llm.corpora import split_words
from tests.llm.test_sharding import validate_and_get_shard_sizes
from tests.support.checks import assert_same_rows, values
from tests.support.rows import write_parquet


@pytest.fixture
def run(spark, sample_dir):
    """Return a function that runs a job, joins its output to the texts and labels, and asserts one row per document."""

    def run_job(job):
        docs = read_table(spark, sample_dir, "documents").select(
            "doc_id", "text", "lang"
        )
        labelled = docs.join(read_table(spark, sample_dir, "labels"), "doc_id", "left")
        rows = job(spark, sample_dir).join(labelled, "doc_id").collect()
        assert sorted(row.doc_id for row in rows) == values(docs, "doc_id")
        return rows

    return run_job


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            queries.minhash_near_duplicates,
            statements.NEAR_DUPLICATE_GROUPS_SQL,
            id="near duplicates",
        ),
        pytest.param(queries.url_verdicts, statements.URL_VERDICTS_SQL, id="urls"),
        pytest.param(
            queries.repeated_passages, statements.REPEAT_REMOVAL_SQL, id="repeats"
        ),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(input_path(sample_dir, table)).create_view(table)
        assert_same_rows(job(spark, sample_dir), conn.sql(statement).to_arrow_table())


def test_contamination_flags_all_verbatim_matches_and_few_other_documents(
    spark, sample_dir, run
):
    items = values(read_table(spark, sample_dir, "benchmark"), "text")
    rows = run(queries.benchmark_contamination)
    verbatim_flags = [
        row.contaminated for row in rows if any(item in row.text for item in items)
    ]
    assert verbatim_flags and all(verbatim_flags)
    assert sum(row.contaminated for row in rows) < 2 * len(verbatim_flags)


def test_cli_writes_output_when_input_schema_differs(spark, tmp_path):
    page = {"page_id": 1, "url": "http://a.net/", "verdict": True}
    write_parquet(
        tmp_path / "pages.parquet", "page_id int, url string, verdict boolean", [page]
    )
    main(
        [
            "url_verdicts",
            "--inputs",
            str(tmp_path),
            "--output",
            str(tmp_path / "verdicts"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "verdicts")), "*") == [
        (1, "a.net", "/", "net/", "block")
    ]


def test_sharding_produces_sixteen_balanced_shards(run):
    rows = run(queries.best_fit_shards)
    sizes = validate_and_get_shard_sizes(rows)
    assert len(sizes) == 16 and sizes[-1] < 1.01 * sizes[0]
    assert all(row.text_crc32 == zlib.crc32(row.text.encode()) for row in rows)


def test_predicts_held_out_quality_labels(run):
    rows = run(queries.pairwise_quality)
    held_out = [row for row in rows if row.held_out and row.quality is not None]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert sum(
        row.quality == row.predicted == row.kept for row in held_out
    ) > 0.95 * len(held_out)


def test_quality_rules_match_unseen_labels(run):
    rows = run(queries.weak_quality_rules)
    eval_rows = [row for row in rows if not row.base_failed and row.quality is not None]
    assert all(
        row.asDict().items() >= test_quality_rules.brute_force(row.text).items()
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert sum(row.kept == row.quality for row in eval_rows) > 0.98 * len(eval_rows)


def test_source_mix_meets_targets_within_sampling_error(run):
    rows = run(queries.source_mix)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        assert row.size == len(split_words(row.text)) and row.taken <= 3 * row.size
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    names = sorted(source_sizes)
    weights = [i % 3 + 1 for i in range(len(names))]
    targets = dict(
        zip(
            names,
            test_mixing.brute_force_allocation(
                [source_sizes[name] for name in names], weights
            ),
        )
    )

    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for name in names:
        # The standard deviation of a document's sampled token count is at most half its size.
        max_stddev = (
            sum((row.size / 2) ** 2 for row in rows if row.source == name) ** 0.5
        )
        assert abs(sampled_sizes[name] - targets[name]) < 3 * max_stddev


def test_predicts_held_out_language_labels(run):
    rows = run(queries.codeword_languages)
    held_out = [row for row in rows if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert sum(row.lang_pred == row.lang for row in held_out) > 0.98 * len(held_out)
