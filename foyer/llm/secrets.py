"""Detect credentials in text using known patterns and sliding-window entropy, in a single pure Spark SQL scan."""

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


class CharacterClass(NamedTuple):
    """A rule that flags a run of `alphabet` if any `window` consecutive characters reach `min_bits` of entropy."""

    alphabet: str
    window: int
    min_bits: float


# Each threshold is about two standard deviations below the entropy of a random window of its class.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.5),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.8
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[A-Z/_+-]++$",  # uppercase words
    r"^(?:[A-Z]?[a-z]{2}(?:[a-z]++[0-9]{0,2})?|[/_+-][0-9]*+)++$",  # words, identifiers and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^[0-9]++$",  # numbers
    r"^sha(?:1|256|384|512)-",  # published integrity hashes
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholder values from documentation
)

# Finding kinds, in tie-break order for findings with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "entropy")

_ASSIGNMENT_PATTERN = r"(?i)(password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=-]+)"
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_STRING_PATTERN = "[0-9a-f]{24,}"

# Entropy is summed in fixed point (billionths of a bit) so that rounding errors do not accumulate along a string.
_SCALE = 10**9


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a `secrets` column with the findings (kind, start, end) in each full text, sorted by start, kind and end.

    Offsets are zero-based, end-exclusive code point indices. The kinds are:

    - `assign`: a name such as password or token, together with its assigned value of six or more characters;
    - `access`: a cloud access key id;
    - `hex`: 24 or more lowercase hexadecimal digits;
    - `entropy`: a maximal run of one of `classes` in which any window reaches the class's Shannon entropy threshold,
      unless it contains a match for an `allow_list` pattern. The allow list never suppresses the other kinds.

    Findings of different kinds may overlap. Null and empty texts have no findings. Rows are scanned independently, so
    duplicate rows get identical results and other columns have no effect. Empty input produces empty output.
    """
    has_min_length = f"length(regexp_extract(hit.value, {_string_literal(_ASSIGNMENT_PATTERN)}, 2)) >= {_MIN_ASSIGNED_LENGTH}"
    span_exprs = [
        _match_spans("assign", _ASSIGNMENT_PATTERN, has_min_length),
        _match_spans("access", _ACCESS_KEY_PATTERN),
        _match_spans("hex", _HEX_STRING_PATTERN),
    ]
    is_allowed = (
        " OR ".join(
            f"hit.value RLIKE {_string_literal(pattern)}" for pattern in allow_list
        )
        or "false"
    )
    for character_class in classes:
        entropy_condition = f"CASE WHEN {is_allowed} THEN false ELSE {peak_entropy('hit.value', character_class)} >= {character_class.min_bits} END"
        span_exprs.append(
            _match_spans(
                "entropy",
                f"[{re.escape(character_class.alphabet)}]{{{character_class.window},}}",
                entropy_condition,
            )
        )

    kinds = ", ".join(map(_string_literal, SECRET_KINDS))
    # Two classes can match the same run. Deduplicate adjacent spans, as array_distinct would compare all struct pairs.
    deduplicated = "filter(spans, (span, i) -> NOT span <=> get(spans, i - 1))"
    sorted_spans = _let(
        "spans", f"sort_array(concat({', '.join(span_exprs)}))", deduplicated
    )
    finding = f"named_struct('kind', array({kinds})[span.kind], 'start', span.start, 'end', span.end)"
    return docs.withColumn(
        "secrets", expr(f"transform({sorted_spans}, span -> {finding})")
    )


def peak_entropy(value: str, character_class: CharacterClass) -> str:
    """Build SQL for the maximum sliding-window entropy of a string, in bits per character.

    The string must be at least one window long. A window of w characters with counts c has entropy
    log2(w) - sum(c log2 c) / w. Each step updates only the counts of the incoming and outgoing characters, and adjusts
    the sum by their two terms.
    """
    alphabet, window, _ = character_class
    terms = [
        round(_SCALE * count * math.log2(count or 1)) for count in range(window + 2)
    ]
    deltas = f"array({', '.join(f'{after - before}L' for before, after in zip(terms, terms[1:]))})"
    next_state = f"""named_struct(
        'counts', transform(tally.counts, (held, code) -> held + int(code = move.enters) - int(code = move.leaves)),
        'total', tally.total + CASE WHEN move.enters = move.leaves THEN 0 ELSE
            {deltas}[tally.counts[move.enters]] - if(move.leaves < 0, 0, {deltas}[tally.counts[move.leaves] - 1]) END,
        'lowest', if(move.leaves < 0, tally.lowest, least(tally.lowest, tally.total)))"""
    window_updates = _let(
        "codes",
        f"transform(split({value}, ''), letter -> instr({_string_literal(alphabet)}, letter) - 1)",
        f"transform(codes, (code, i) -> named_struct('enters', code, 'leaves', nvl(get(codes, i - {window}), -1)))",
    )
    initial_state = f"named_struct('counts', array_repeat(0, {len(alphabet)}), 'total', 0L, 'lowest', {terms[window]}L)"
    max_entropy = (
        f"log2({window}) - least(tally.lowest, tally.total) / {_SCALE * window}"
    )
    return f"aggregate({window_updates}, {initial_state}, (tally, move) -> {next_state}, tally -> {max_entropy})"


def _match_spans(kind: str, pattern: str, condition: str = "true") -> str:
    """Build SQL for the leftmost non-overlapping matches that satisfy a condition on `hit.value`, as (start, kind, end).

    Spark returns the matched strings but not their offsets, so end offsets are computed as the cumulative length of
    the matches and the gaps before them.
    """
    gaps = f"slice(split(text, {_string_literal(pattern)}), 1, size(found))"
    ends = _prefix_sums(
        f"zip_with({gaps}, found, (gap, value) -> length(gap) + length(value))",
        "size(found)",
    )
    matches = f"zip_with(found, {ends}, (value, stop) -> named_struct('value', value, 'end', stop))"
    span = f"named_struct('start', hit.end - length(hit.value), 'kind', {SECRET_KINDS.index(kind)}, 'end', hit.end)"
    spans = f"if(size(found) > 0, transform(filter({matches}, hit -> {condition}), hit -> {span}), array())"
    return _let(
        "found", f"regexp_extract_all(text, {_string_literal(pattern)}, 0)", spans
    )


def _prefix_sums(numbers: str, count: str) -> str:
    """Build SQL for prefix sums using doubling strides; appending sums one by one would copy the array each time."""
    add_stride = "transform(sums, (part, i) -> part + nvl(get(sums, i - shiftleft(1, stride)), 0))"
    return f"aggregate(sequence(0, int(log2({count}))), {numbers}, (sums, stride) -> {add_stride})"


def _let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`; Spark does no subexpression elimination inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
