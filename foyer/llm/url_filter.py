"""Allow or block pages using host and path rules, without joining the pages to the rules."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    left,
    length,
    lit,
    regexp_extract,
    struct,
    transform,
    translate,
)

from foyer.llm.bloom_cascade import MAX_BYTES, build_cascade, fingerprint
from foyer.llm.frames import unique_column_name

ALLOW, BLOCK = "allow", "block"
MAX_RULE_SHAPES = 10_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = ALLOW,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add each `url`'s `host`, `path`, best matching `rule` (host and path concatenated) and `verdict`.

    `rules` has the schema (host, path, verdict). A rule matches its host and all subdomains if its path is a prefix of
    the page's. The longest match takes precedence; ties go to block rules, then to the last in code point order.
    Unmatched pages get a null rule and `default_verdict`. Rules with no host or with a verdict other than allow or
    block are ignored, and a null path matches every path.

    The host follows the first `://` and is ASCII-lowercased; the path ends before `?` or `#`. Both are empty if the
    URL is null or has no `://`. Duplicate pages and rules are allowed, and empty `pages` give an empty result.

    Each page generates a few candidate rules. The candidate keys of all pages form the universe over which a Bloom
    filter cascade of the listed rules is exact, so assigning verdicts takes a scan and no shuffle.
    """
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    normalized_rules = valid_rules.select(
        _ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    shapes = (
        normalized_rules.selectExpr("size(split(host, '[.]'))", "length(path)")
        .distinct()
        .head(MAX_RULE_SHAPES + 1)
    )
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            f"The rules have over {MAX_RULE_SHAPES} combinations of host depth and path length"
        )

    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group_index)
        for group_index in (1, 2)
    )
    candidates_col = unique_column_name(pages, "_possible")
    is_listed_col = unique_column_name(pages, "_is_listed")
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})
    with_candidates = parsed.withColumn(candidates_col, _candidate_rules(shapes))
    candidate_keys = transform(
        candidates_col, lambda rule: fingerprint(rule.host, rule.path, rule.verdict)
    )

    rule_keys = normalized_rules.select(
        fingerprint(col("host"), col("path"), col("verdict")).alias("key")
    )
    universe = with_candidates.select(explode(candidate_keys).alias("key"))
    cascade = build_cascade(
        rule_keys, universe, 2 * len(shapes) * pages.count(), max_bytes
    )

    with_matches = with_candidates.withColumn(
        is_listed_col, cascade.lists(pages.sparkSession, candidate_keys)
    )
    best_match = array_max(
        F.filter(candidates_col, lambda _, index: col(is_listed_col)[index])
    )
    with_verdicts = with_matches.withColumns(
        {
            "rule": best_match.rule,
            "verdict": coalesce(best_match.verdict, lit(default_verdict)),
        }
    )
    return with_verdicts.drop(candidates_col, is_listed_col)


def _candidate_rules(shapes: list[tuple[int, int]]) -> Column:
    """Build a page's candidate rules for each (host label count, path length), as structs that sort by precedence."""

    def build_shape_candidates(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape[0]).alias(
            "host"
        )
        path = left("path", shape[1]).alias("path")
        rule = concat(host, path).alias("rule")
        verdicts = (lit(verdict).alias("verdict") for verdict in (ALLOW, BLOCK))
        return array(
            *(
                struct(length(rule).alias("length"), verdict, rule, host, path)
                for verdict in verdicts
            )
        )

    shapes_sql = ", ".join(
        f"array({num_labels}, {path_length})"
        for num_labels, path_length in sorted(shapes)
    )
    return flatten(
        transform(
            expr(f"CAST(array({shapes_sql}) AS array<array<int>>)"),
            build_shape_candidates,
        )
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
