"""Word, character and line counts used as signals by the quality rules and the quality ranker."""

import string

import numpy as np
from pyspark.sql import DataFrame

from foyer.llm.arrays import (
    to_struct_array,
    range_coverage_mask,
    mix64,
    find_run_boundaries,
)
from foyer.llm.frames import with_struct_fields
from foyer.llm.words import WHITESPACE, TokenizedTexts, make_text_udf

# Every non-ASCII code point counts as a letter, identified by its UTF-8 leading byte.
_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CHARACTER_COUNTS = {
    "word_chars": bytes(set(range(256)) - set(WHITESPACE + _UTF8_CONTINUATION_BYTES)),
    "n_symbols": b"#*$%&|<>",
    "n_letters": _LETTER_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
}
_WORD_COUNTS = (
    "n_words",
    "n_plain_words",
    "n_short_words",
    "n_distinct_words",
    "n_echo_words",
    "n_repeat_words",
)
SIGNALS = (*_WORD_COUNTS, *_CHARACTER_COUNTS, "n_lines", "n_dup_lines")


def with_signals(docs: DataFrame) -> DataFrame:
    """Add a column for each count in SIGNALS, computed over the full text. All are 0 for a null or empty text.

    - `n_words`: runs of characters other than ASCII whitespace; `word_chars`: code points in those words.
    - `n_plain_words`: words that start with a letter and end with a letter, optionally followed by one other character.
    - `n_short_words`: plain words of up to three bytes, which are mostly function words.
    - `n_distinct_words`: distinct words; `n_echo_words`: words equal to the previous word.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text, first occurrence included.
    - `n_symbols` (#*$%&|<>), `n_letters`, `n_capitals`, `n_digits`, `n_exclamations`: character counts.
    - `n_lines`: non-blank lines; `n_dup_lines`: non-blank lines that duplicate an earlier line.
    """
    signals_udf = make_text_udf(
        lambda texts: to_struct_array(**count_signals(TokenizedTexts(texts))),
        " long, ".join(SIGNALS) + " long",
    )
    return with_struct_fields(docs, signals_udf("text"))


def count_signals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the counts described in `with_signals` for a batch slice of texts."""
    counts = _count_words(words) | _count_characters(words) | _count_lines(words)
    return {name: counts[name] for name in SIGNALS}


def _count_words(words: TokenizedTexts) -> dict[str, np.ndarray]:
    is_letter = np.isin(np.arange(256), list(_LETTER_BYTES + _UTF8_CONTINUATION_BYTES))
    has_plain_ending = (
        is_letter[words.data[words.ends - 1]]
        | is_letter[words.data[np.maximum(words.ends - 2, words.starts)]]
    )
    is_plain = is_letter[words.data[words.starts]] & has_plain_ending

    salts = mix64(np.arange(len(words.counts)))[words.owners]
    salted_hashes = words.hashes ^ salts
    equals_previous = np.zeros(len(salted_hashes), bool)
    equals_previous[1:] = salted_hashes[1:] == salted_hashes[:-1]

    trigram_starts, trigram_hashes = words.windows(range(3))
    trigram_hashes ^= salts[trigram_starts]
    order = np.argsort(trigram_hashes)
    trigram_counts = np.diff(find_run_boundaries(trigram_hashes[order]))
    repeat_starts = trigram_starts[order[np.repeat(trigram_counts > 1, trigram_counts)]]
    return {
        "n_words": words.counts,
        "n_plain_words": words.count_per_text(is_plain),
        "n_short_words": words.count_per_text(
            is_plain & (words.ends - words.starts <= 3)
        ),
        "n_distinct_words": _count_distinct(
            salted_hashes, words.owners, len(words.counts)
        ),
        "n_echo_words": words.count_per_text(equals_previous),
        "n_repeat_words": words.count_per_text(
            range_coverage_mask(repeat_starts, repeat_starts + 3, len(salted_hashes))
        ),
    }


def _count_characters(words: TokenizedTexts) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    bin_indices = (
        np.repeat(np.arange(n_texts) * 256, np.diff(words.text_bounds)) + words.data
    )
    histograms = np.bincount(bin_indices, minlength=n_texts * 256).reshape(n_texts, 256)
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _CHARACTER_COUNTS.items()
    }


def _count_lines(words: TokenizedTexts) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    text_indices = np.searchsorted(words.text_bounds, starts, "right") - 1
    line_counts = np.bincount(text_indices, minlength=len(words.counts))
    distinct_counts = _count_distinct(
        words.hash_spans(starts, ends) ^ mix64(text_indices),
        text_indices,
        len(line_counts),
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _count_distinct(
    salted_hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count each text's distinct values, given hashes that are salted by text."""
    order = np.argsort(salted_hashes)
    return np.bincount(
        text_indices[order[find_run_boundaries(salted_hashes[order])[:-1]]],
        minlength=n_texts,
    )
