"""Tests for reports against manually calculated results."""

from datetime import date

from foyer.operators.dimensions.calendar import calendar_days
from foyer.operators.dimensions.customers import dim_customer
from foyer.operators.facts.bookings import clean_bookings
from foyer.operators.marts.customers import customer_metrics
from foyer.operators.reports import customers, passes
from foyer.plans import names
from foyer.plans.audits import build_duplicate_key_report
from tests.support.checks import values
from tests.support.rows import bookings, make_benefit_catalogue, facts, plans


def make_two_pass_facts():
    return facts(
        {
            "pass_subscription_id": "P1",
            "booking_date": "2025-01-01",
            "pass_ticket_discount": 150,
            "total_amount": 10,
        },
        {
            "pass_subscription_id": "P1",
            "booking_date": "2025-02-01",
            "pass_dining_voucher": 100,
            "user_id": "U2",
        },
        {
            "pass_subscription_id": "P2",
            "booking_date": "2025-01-02",
            "pass_snack_discount": 70,
            "total_amount": 5,
        },
        {
            "booking_date": "2025-01-02",
            "restaurant_instant_discount": 999,
            "total_amount": 999,
        },
    )


def test_pass_roi_counts_shared_pass_once_in_purchase_month():
    columns = (
        "cohort_month",
        "passes",
        "pass_revenue",
        "total_discounts",
        "booking_revenue",
        "roi_pct",
    )
    assert values(
        passes.compute_pass_roi(make_two_pass_facts(), plans()),
        *columns,
        "loss_making_passes"
    ) == [("2025-01-01", 2, "400.00", "320.00", "15.00", "25.00", 1)]


def test_daily_subscriptions_count_pass_as_active_through_end_date(spark):
    report_df = passes.summarize_daily_subscriptions(
        make_two_pass_facts(),
        plans(validity_days=2),
        calendar_days(spark),
        date(2025, 1, 5),
    )
    assert values(
        report_df,
        "day(report_date)",
        "new_passes",
        "lapsed_passes",
        "active_passes",
        "discounts_redeemed",
    ) == [
        (1, 1, 0, 1, "150.00"),
        (2, 1, 0, 2, "70.00"),
        (3, 0, 0, 2, "0.00"),
        (4, 0, 1, 1, "0.00"),
        (5, 0, 1, 0, "0.00"),
    ]


def test_status_share_is_computed_per_demographic_group():
    profiles = [
        ("Female", "2025-03-31"),
        ("Female", "2025-03-30"),
        ("Female", "2025-01-15"),
        ("Male", "2024-01-01"),
    ]
    raw_df = bookings(
        *[
            {"user_id": day, "customer_gender": gender, "booking_date": day}
            for gender, day in profiles
        ]
    )
    report_df = customers.summarize_demographics(
        customer_metrics(dim_customer(raw_df), clean_bookings(raw_df), date(2025, 4, 1))
    )
    by_gender_df = report_df.filter("attribute = 'customer_gender'")
    assert values(
        by_gender_df,
        "attribute_value",
        "customer_status",
        "customers",
        "status_share_pct",
    ) == [
        ("Female", "Active", 2, "66.67"),
        ("Female", "At Risk", 1, "33.33"),
        ("Male", "Churned", 1, "100.00"),
    ]


def test_duplicates_are_counted_for_composite_and_lookup_keys(warehouse):
    tables = {
        names.CUSTOMERS: dim_customer(bookings({})),
        names.PLANS: plans(),
        names.BENEFIT_TYPES: make_benefit_catalogue(),
    }
    with warehouse.transaction() as transaction:
        for name, df in tables.items():
            transaction.replace(name, df.union(df.limit(1)))
    assert values(
        build_duplicate_key_report(warehouse.snapshot()),
        "key_column",
        "row_count",
        "surplus_rows",
    ) == [
        ("benefit_type_id", 4, 1),
        ("benefit_type_key", 4, 1),
        ("customer_id", 2, 1),
        ("customer_id, version_number", 2, 1),
        ("customer_key", 2, 1),
        ("pass_plan_key", 2, 1),
    ]
