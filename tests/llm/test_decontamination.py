"""Test spaced-seed search against a brute-force comparison of all windows."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit

from foyer.llm.decontamination import SpacedSeeds, decontaminate, find_overlaps
from foyer.llm.inputs import SCHEMAS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support.checks import get_physical_plan, values
from tests.support.rows import make_df

BENCHMARK_ITEM_WORDS = [f"word{i}" for i in range(20)]
# Maps window length in words to the number of substitutions the default masks tolerate.
TOLERANCES = {8: 0, 9: 0, 10: 0, 11: 1, 12: 1, 13: 2}


def make_benchmark(*texts):
    return make_df(
        SCHEMAS["benchmark"],
        [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)],
    )


def brute_force_overlaps(words, items):
    """Return (item_id, document word position) for each word in a window that matches an item within tolerance.

    Items shorter than a window are compared in full.
    """
    return {
        (item_id, start + offset)
        for item_id, item in enumerate(items)
        if (width := min(len(item), 13)) in TOLERANCES
        for start in range(len(words) - width + 1)
        for item_start in range(len(item) - width + 1)
        if sum(a != b for a, b in zip(words[start : start + width], item[item_start:]))
        <= TOLERANCES[width]
        for offset in range(width)
    }


def assert_equal_to_brute_force(texts, items, **options):
    rows = find_overlaps(
        make_documents(map(" ".join, texts)),
        make_benchmark(*map(" ".join, items)),
        **options,
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        actual = {
            (hit.item_id, hit.start + offset)
            for hit in row.overlaps
            for offset in range(hit.n_words)
        }
        assert actual == brute_force_overlaps(texts[row.doc_id], items)


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_overlaps_match_brute_force(block_bytes):
    rng = Random(1)
    items = [*(generate_words(rng, rng.randint(10, 40)) for _ in range(5)), ["la"] * 15]
    texts = [
        generate_words(rng, rng.randint(0, 9))
        + replace_random_words(rng, item, rng.randint(0, 8))
        + rng.choice([[], item])
        for item in items * 12
    ]
    assert_equal_to_brute_force(texts, items, block_bytes=block_bytes)


def test_items_shorter_than_window_are_matched_in_full():
    rng = Random(2)
    items = [generate_words(rng, length) for length in (3, 8, 1, 9, 10, 7, 11, 14, 12)]
    texts = [
        generate_words(rng, rng.randint(0, 2))
        + replace_random_words(rng, item, n_edits)[start:]
        + generate_words(rng, rng.randint(0, 2))
        for item in items * 4
        for n_edits in range(min(len(item), 3))
        for start in (0, 1)
    ]
    assert {
        item_id for text in texts for item_id, _ in brute_force_overlaps(text, items)
    } == {1, 3, 4, 6, 7, 8}
    assert_equal_to_brute_force([*texts, sum(items, [])], items)


def test_results_are_independent_of_benchmark_block_size():
    rng = Random(3)
    items = [" ".join(generate_words(rng, 20)) for _ in range(8)]
    duplicate_rows = [{"doc_id": None, "text": " ".join(items * 2)}] * 2
    docs = with_conflicting_columns(
        make_documents([*EDGE_CASE_TEXTS, *items, *items], duplicate_rows)
    ).withColumn("digest", lit(1))
    single_block, multi_block = (
        find_overlaps(docs, make_benchmark(*items), block_bytes=size)
        for size in (10**6, 300)
    )

    assert multi_block.columns == docs.columns
    assert values(multi_block, "doc_id", "overlaps") == values(
        single_block, "doc_id", "overlaps"
    )
    assert values(multi_block.filter("doc_id IS NULL"), "size(overlaps)") == [16, 16]
    assert values(
        decontaminate(docs, make_benchmark(*items), block_bytes=300), "doc_id"
    ) == list(range(len(EDGE_CASE_TEXTS)))


def test_tolerates_any_two_substitutions_but_not_three():
    edit_combinations = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "other" if pos in edit_positions else BENCHMARK_ITEM_WORDS[pos]
            for pos in range(13)
        )
        for edit_positions in edit_combinations
    ]
    result = find_overlaps(
        make_documents(texts), make_benchmark(" ".join(BENCHMARK_ITEM_WORDS))
    )
    assert values(result.filter("size(overlaps) > 0"), "doc_id") == list(range(78))
    assert "Exchange" not in get_physical_plan(result)


def test_finds_overlap_at_end_of_long_text_ignoring_case_and_punctuation():
    reformatted_item = (
        "“"
        + ",\n".join(
            [*BENCHMARK_ITEM_WORDS[:5], "x", *BENCHMARK_ITEM_WORDS[6:]]
        ).upper()
        + "”"
    )
    (row,) = find_overlaps(
        make_documents(["filler " * 200_000 + reformatted_item]),
        make_benchmark(" ".join(BENCHMARK_ITEM_WORDS)),
    ).collect()
    assert row.overlaps == [(200_000, 20, 1, 0)]


def test_drops_contaminated_rows_and_keeps_edge_case_rows():
    item_text = " ".join(BENCHMARK_ITEM_WORDS)
    halves = [" ".join(BENCHMARK_ITEM_WORDS[:10]), " ".join(BENCHMARK_ITEM_WORDS[10:])]
    rows = [
        {"doc_id": None, "text": item_text},
        {"doc_id": 0, "text": item_text},
        {"doc_id": None},
        {"doc_id": 1, "text": ""},
    ]
    docs = with_conflicting_columns(make_documents([*EDGE_CASE_TEXTS, *halves], rows))
    items = make_df(
        SCHEMAS["benchmark"],
        [
            {"text": item_text},
            {"text": item_text},
            {"item_id": 1},
            {"item_id": 2, "text": "one"},
        ],
    )
    clean = decontaminate(docs, items)

    assert values(clean, "doc_id") == [None, 0, 1, *range(1, len(EDGE_CASE_TEXTS) + 2)]
    assert clean.columns == docs.columns
    assert_columns_unchanged(clean.collect())


@pytest.mark.parametrize("items", [[], [" "], ["too short"]])
def test_empty_tables(items):
    assert decontaminate(make_documents(), make_benchmark(*items)).isEmpty()
    assert (
        decontaminate(
            make_documents([" ".join(BENCHMARK_ITEM_WORDS), None]),
            make_benchmark(*items),
        ).count()
        == 2
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss overlaps"):
        SpacedSeeds(masks=("1111111",))
