"""Test bin packing against a linear search and verify shard invariants."""

from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from foyer.llm import sharding
from foyer.llm.bin_packing import best_fit_decreasing, find_min_capacity
from foyer.llm.sharding import pack_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents,
    with_conflicting_columns,
)
from tests.support.checks import values

SIZES = st.lists(st.integers(1, 60), max_size=60)


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 100))
def test_best_fit_decreasing_matches_linear_search(sizes, capacity):
    remaining, expected = [], {}
    for item, size in sorted(enumerate(sizes), key=lambda pair: -pair[1]):
        candidate_bins = [
            (free_space, bin_id)
            for bin_id, free_space in enumerate(remaining)
            if free_space >= size
        ]
        expected[item] = min(candidate_bins)[1] if candidate_bins else len(remaining)
        remaining += [] if candidate_bins else [capacity]
        remaining[expected[item]] -= size
    assert dict(enumerate(best_fit_decreasing(sizes, capacity))) == expected


@settings(deadline=None, database=None)
@given(SIZES, st.integers(1, 8))
def test_min_capacity_respects_bin_limit(sizes, max_bins):
    assert (
        len(set(best_fit_decreasing(sizes, find_min_capacity(sizes, max_bins))))
        <= max_bins
    )


def generate_variable_length_texts(count):
    rng = Random(1)
    return [f"{i} " + "é" * rng.randint(0, 100) for i in range(count)]


def validate_and_get_shard_sizes(rows):
    """Assert that slots are contiguous and identical texts are adjacent, then return the sorted shard sizes."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    run_starts_by_text = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.size == len((row.text or "").encode()) + 1
        sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        run_starts_by_text[row.text].append(
            (row.shard, row.slot - len(run_starts_by_text[row.text]))
        )
    assert list(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(set(run_starts)) == 1 for run_starts in run_starts_by_text.values())
    return sorted(sizes.values())


def test_remaining_shards_are_balanced_when_one_group_is_oversized():
    duplicate_rows = [
        {"doc_id": None, "text": "twice"},
        {"doc_id": 3, "text": "one"},
    ] * 2
    docs = with_conflicting_columns(
        make_documents(
            [
                *EDGE_CASE_TEXTS,
                *generate_variable_length_texts(2000),
                *["hot " * 30] * 1000,
            ],
            duplicate_rows,
        )
    )
    rows = pack_shards(docs, shards=8).collect()
    *other_sizes, largest_size = validate_and_get_shard_sizes(rows)

    assert (len(rows), len(other_sizes), largest_size) == (3012, 7, 121_000)
    assert other_sizes[-1] - other_sizes[0] < 0.01 * other_sizes[0]
    assert_columns_unchanged(rows, but=["size", "shard"])
    assert Counter(pack_shards(docs.repartition(5), shards=8).collect()) == Counter(
        rows
    )


@pytest.mark.parametrize("lot_items", [200_000, 200])
def test_fixed_capacity_shard_count_is_near_optimal(lot_items):
    sizes = validate_and_get_shard_sizes(
        pack_shards(
            make_documents(generate_variable_length_texts(3000)),
            capacity=30_000,
            lot_items=lot_items,
        ).collect()
    )
    assert sizes[-1] <= 30_000
    assert len(sizes) <= sum(sizes) // 30_000 + 2


def test_rows_with_duplicate_text_and_id_are_assigned_slots_in_small_chunks(
    monkeypatch,
):
    captured_totals = []
    original_piece_totals = sharding._piece_totals

    def spy_piece_totals(*args):
        captured_totals.append(original_piece_totals(*args))
        return captured_totals[-1]

    monkeypatch.setattr(sharding, "_piece_totals", spy_piece_totals)
    duplicate_rows = [
        {"doc_id": None},
        {"doc_id": None, "text": "hot"},
        {"doc_id": 1, "text": "hot"},
    ] * 1000
    docs = with_conflicting_columns(
        make_documents(
            [*["hot"] * 20, *generate_variable_length_texts(200)], duplicate_rows
        )
    )
    packed = pack_shards(docs, shards=4, lot_items=100)
    rows = packed.collect()
    assignment_columns = ("doc_id", "text", "shard", "slot")

    assert (len(rows), len(validate_and_get_shard_sizes(rows))) == (3220, 4)
    assert max(values(captured_totals[-1], "rows")) < 200
    assert_columns_unchanged(rows, but=["size", "shard"])
    assert values(
        pack_shards(docs.repartition(5), shards=4, lot_items=100), *assignment_columns
    ) == values(packed, *assignment_columns)


def test_write_shards_preserves_rows_and_keeps_groups_together(spark, tmp_path):
    docs = make_documents([*generate_variable_length_texts(50), "long " * 200_000])
    write_shards(
        pack_shards(docs, shards=3, group=col("doc_id") % 5), str(tmp_path / "shards")
    )
    written = spark.read.parquet(str(tmp_path / "shards"))

    assert values(written, "doc_id", "text") == values(docs, "doc_id", "text")
    assert len(set(values(written, "doc_id % 5", "shard"))) == 5


def test_handles_empty_input_and_requires_shard_count_or_capacity():
    assert pack_shards(make_documents(), shards=16).isEmpty()
    with pytest.raises(ValueError, match="either"):
        pack_shards(make_documents())
