"""Tests for scalar SQL expressions and business rules."""

import pytest
from pyspark.sql import SparkSession

from foyer.functions import masks, numbers
from foyer.functions.categories import BUSINESS_LINE, CATEGORY_SPLITS
from foyer.functions.customers import register_customer_rules
from foyer.functions.dates import to_utc, month_diff
from foyer.functions.keys import digest_id, surrogate_key
from foyer.functions.text import clean_id, quoted
from tests.support.checks import values
from tests.support.rows import make_df


def evaluate(expression: str):
    return values(SparkSession.active().sql("VALUES (0)"), expression)[0]


def evaluate_on_text(expression: str, text: str | None, column: str = "text"):
    return values(make_df(f"{column} string", [{column: text}]), expression)[0]


@pytest.fixture(scope="module", autouse=True)
def customer_rules(spark):
    register_customer_rules(spark)


@pytest.mark.parametrize(
    ("value", "bookings", "tier"),
    [
        ("50000", 1, "Platinum"),
        ("0", 20, "Platinum"),
        ("49999.99", 19, "Gold"),
        ("NULL", 10, "Gold"),
        ("10000", 1, "Silver"),
        ("NULL", 5, "Silver"),
        ("9999.99", 4, "Bronze"),
        ("NULL", 1, "Bronze"),
    ],
)
def test_loyalty_tier_uses_value_or_booking_count_threshold(value, bookings, tier):
    assert evaluate(f"loyalty_tier({value}, {bookings})") == tier


@pytest.mark.parametrize(
    ("age", "group"),
    [
        ("-4", "Under 18"),
        ("17.5", "18-25"),
        (" 25.49 ", "18-25"),
        ("25.6", "26-35"),
        ("+45", "36-45"),
        ("55", "46-55"),
        ("56", "56+"),
        ("9" * 39, "56+"),
        ("-" + "9" * 39, "Under 18"),
        ("n/a", "Unknown"),
        ("2e1", "Unknown"),
        ("30\t", "Unknown"),
        ("30\n", "Unknown"),
        (None, "Unknown"),
    ],
)
def test_age_group_rounds_before_bucketing(age, group):
    assert evaluate_on_text("age_group(text)", age) == group


@pytest.mark.parametrize(
    ("mask", "clear", "masked"),
    [
        # Synthetic names, email addresses and phone numbers.
        (masks.mask_name, " Mira  del Tovan ", "Mira T."),
        (masks.mask_name, "Li 𠮷田", "Li 𠮷."),
        (masks.mask_name, "Velo", "Velo"),
        (masks.mask_name, None, None),
        (masks.mask_email, "mira@mail.post.example", "mi****@m****.example"),
        (masks.mask_email, "m@.example", "m****@.****.example"),
        (masks.mask_email, "mira.t@post", "****"),
        (masks.mask_email, "@post.example", "****"),
        (masks.mask_email, "a@b@post.example", "****"),
        (masks.mask_email, None, None),
        (masks.mask_phone, "+999 555-01 23", "******0123"),
        (masks.mask_phone, "ext. 123", "******"),
        (masks.mask_phone, None, None),
        (masks.mask_amount, "12.50", None),
    ],
)
def test_masks_sensitive_values(mask, clear, masked):
    assert evaluate_on_text(mask("text"), clear) == masked


@pytest.mark.parametrize(
    ("text", "cleaned"), [(" U1 ", "U1"), ("U1\t", "U1\t"), (" ", " "), ("  ", None)]
)
def test_clean_id_trims_only_spaces(text, cleaned):
    assert evaluate_on_text(clean_id("text"), text) == cleaned


def test_quoted_escapes_special_characters():
    text = "it's a \\' trap'); --"
    assert evaluate(quoted(text)) == text


@pytest.mark.parametrize(
    ("expression", "result"),
    [
        (numbers.ratio("2.01", "2"), "1.01"),
        (numbers.ratio("-2.01", "2"), "-1.01"),
        (numbers.ratio("10049999.99", "10000000"), "1.00"),
        (numbers.ratio("1", "0"), None),
        (numbers.percent("1", "3"), "33.33"),
        (numbers.capped_percent("5", "2"), "100.00"),
        (numbers.capped_percent("5", "NULL"), None),
        (numbers.add_amounts("NULL", "1.5"), "1.50"),
    ],
)
def test_decimals_are_rounded_once_half_away_from_zero(expression, result):
    assert evaluate(expression) == result


def test_month_diff_counts_month_boundaries():
    assert evaluate(month_diff("DATE '2024-12-31'", "DATE '2025-01-01'")) == 1


def test_to_utc_ignores_session_time_zone():
    assert (
        evaluate(f"string({to_utc('timestamp_seconds(1772937000)')})")
        == "2026-03-08 02:30:00"
    )


def test_null_category_defaults_to_events_but_matches_no_split():
    matches_any_split = f"({' OR '.join(CATEGORY_SPLITS.values())}) IS TRUE"
    assert evaluate_on_text(BUSINESS_LINE, None, "booking_category") == "Events"
    assert not evaluate_on_text(matches_any_split, None, "booking_category")
    assert evaluate_on_text(
        CATEGORY_SPLITS["event"], "Movies - Snacks", "booking_category"
    )


def test_generated_keys_are_derived_from_source_ids():
    assert evaluate_on_text(surrogate_key("text"), None) is None
    assert evaluate_on_text(surrogate_key("text"), "U1") != evaluate_on_text(
        surrogate_key("text"), "u1"
    )
    assert evaluate_on_text(digest_id("TXN_", "text", 10), "abc") == "TXN_900150983C"
