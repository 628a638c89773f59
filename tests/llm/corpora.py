"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from foyer.llm.inputs import SCHEMAS
from tests.support.rows import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00 \x00\x00",
    "no\xa0break\u2003here 😀 É",
    "x" * 5000,
    "12 34 !",
]

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ung ein ich keit ver ge ä ü ß zu pf".split(),
    "ru": "ст но то на ен ов ни ра во ко ро пр".split(),
}
FUNCTION_WORDS = {
    "en": "the of and a to".split(),
    "de": "der die und im".split(),
    "ru": "и в я с".split(),
}

# Names that collide with the operators' intermediate or output columns, or that require quoting.
CONFLICTING_COLUMN_NAMES = """
    row n rank count size shard group item piece rate target found span hit codes spans text_hash shingles half_keys
    draw label score kept overlaps _fields _group _PIECE _place _rate _overlaps _repeats _possible a.b
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_words(rng: Random, count: int, lang: str = "en") -> list[str]:
    """Generate synthetic words, about a third of which are function words."""
    return [
        (
            rng.choice(FUNCTION_WORDS[lang])
            if rng.random() < 1 / 3
            else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_corrupted_text(rng: Random, count: int) -> str:
    """Generate low-quality text using one of four corruption patterns, chosen at random."""
    words = generate_words(rng, count)
    return rng.choice(
        [
            " ".join(word + rng.choice("#$%&*") * 3 for word in words),
            " | ".join(word for word in words if len(word) > 3),
            " ".join(f"{word.upper()}!!" for word in words[: count // 4] * 4),
            " ".join(word for word in words[:5] for _ in range(count // 5)),
        ]
    )


def replace_random_words(rng: Random, words: Sequence[str], n_edits: int) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.randrange(10**9)}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    ]


def make_documents(
    texts: Iterable[str | None] = (), rows: Iterable[dict] = ()
) -> DataFrame:
    """Build a documents DataFrame from `texts` (IDs from 0) and any extra `rows`, coalesced to three partitions."""
    text_rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    return make_df(SCHEMAS["documents"], [*text_rows, *rows]).coalesce(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))


def assert_columns_unchanged(rows: Iterable[Row], but: Iterable[str] = ()) -> None:
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in but
    } == {"mine"}
