"""Evaluate the ML models on held-out data."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from foyer.operators.frames import update_where
from foyer.operators.models.churn import predict_churn
from foyer.operators.models.forecast import revenue_forecast
from foyer.operators.models.segments import cluster_customers
from foyer.queries import insights
from foyer.queries.base import REPORTING_DATE, StarSchema
from foyer.sources.schemas import BOOKINGS
from tests.support.checks import assert_same_rows, values
from tests.support.rows import facts, make_raw_row, write_parquet

CHURN_CUTOFF = date(2026, 1, 15)
FORECAST_CUTOFF = date(2026, 3, 18)


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory) -> str:
    """Write synthetic bookings with varied signup dates and booking rates, higher weekend spend, churn and edge cases."""
    rng = Random(2)
    booking_rows = [
        {"user_id": " "},
        {"booking_id": ""},
        {"user_id": "U-refund", "total_amount": -50},
    ]
    for customer_no in range(900):
        signup_offset = rng.randrange(500)
        booking_rate = rng.uniform(0.02, 0.25)
        for day_offset in range(
            signup_offset, min(signup_offset + int(rng.expovariate(1 / 200)), 560) + 1
        ):
            if day_offset == signup_offset or rng.random() < booking_rate:
                day = REPORTING_DATE - timedelta(days=560 - day_offset)
                amount = rng.choice(
                    [
                        None,
                        *[rng.randrange(80, 120) * (3 if day.weekday() > 4 else 1)] * 9,
                    ]
                )
                booking_rows.append(
                    {
                        "user_id": f"U{customer_no}",
                        "booking_date": day,
                        "total_amount": amount,
                    }
                )
    folder = tmp_path_factory.mktemp("visits")
    write_parquet(
        folder / "bookings.parquet",
        BOOKINGS,
        [make_raw_row(row_id, **row) for row_id, row in enumerate(booking_rows)],
    )
    return str(folder)


@pytest.fixture(params=["made up", "large sample"])
def data_dir(request, made_up_dir, samples) -> str:
    return made_up_dir if request.param == "made up" else str(samples / "sf0.1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_model_matches_recency_auc_and_beats_constant_baseline(spark, data_dir):
    predictions_pdf = insights.customer_churn_model(spark, data_dir).toPandas()
    churned = predictions_pdf.churned
    probability = predictions_pdf.churn_probability

    assert min(churned.sum(), (~churned).sum()) >= 100
    assert probability.between(0, 1).all()
    assert (
        area_under_curve(probability, churned)
        >= area_under_curve(predictions_pdf.days_since_last_booking, churned) - 0.03
    )
    assert ((probability - churned) ** 2).mean() < churned.var(ddof=0)


def test_churn_model_has_no_future_data_leakage(spark, made_up_dir):
    facts_df = StarSchema(spark, made_up_dir).facts
    full_data_scores, truncated_data_scores = (
        dict(
            values(
                predict_churn(input_df, CHURN_CUTOFF),
                "customer_id",
                "churn_probability",
            )
        )
        for input_df in (facts_df, facts_df.where(f"booking_date <= '{CHURN_CUTOFF}'"))
    )
    assert full_data_scores == pytest.approx(truncated_data_scores, abs=1e-6)


def test_churn_probability_defaults_to_half_without_training_data():
    booking_dates = {
        "U1": ["2026-01-15", "2026-04-15"],
        "U2": ["2026-01-10", "2026-04-16"],
        "U3": ["2026-01-16"],
    }
    facts_df = facts(
        *[
            {"user_id": customer_id, "booking_date": day}
            for customer_id in booking_dates
            for day in booking_dates[customer_id]
        ]
    )
    assert values(predict_churn(facts_df, CHURN_CUTOFF), "*") == [
        ("U1", 0, False, 0.5),
        ("U2", 5, True, 0.5),
    ]


def test_rfm_clusters_are_compact(spark, data_dir):
    customers_pdf = insights.customer_rfm_clusters(spark, data_dir).toPandas()
    features = np.log1p(
        customers_pdf[["recency_days", "frequency", "monetary"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features, labels = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), customers_pdf.segment.to_numpy()
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest_cluster = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_clustering_handles_identical_customers_and_empty_input():
    assert (
        len(
            set(
                values(
                    cluster_customers(facts({}, {"user_id": "U2"}), REPORTING_DATE),
                    "segment",
                )
            )
        )
        == 1
    )
    assert cluster_customers(facts(), REPORTING_DATE).isEmpty()


def test_forecast_beats_moving_average_baseline(spark, data_dir):
    forecast_pdf = insights.revenue_forecast(spark, data_dir).toPandas()
    actual = forecast_pdf.actual_revenue.astype(float)

    assert len(forecast_pdf) == 3 * 28
    assert np.isfinite(forecast_pdf.forecast_revenue).all()
    assert (forecast_pdf.forecast_revenue - actual).abs().mean() < (
        forecast_pdf.baseline_revenue - actual
    ).abs().mean()


def test_forecast_has_no_future_data_leakage(spark, made_up_dir):
    facts_df = StarSchema(spark, made_up_dir).facts
    perturbed_df = update_where(
        facts_df, f"booking_date > '{FORECAST_CUTOFF}'", total_amount="1"
    )
    expected_df = revenue_forecast(facts_df, FORECAST_CUTOFF).drop("actual_revenue")
    assert_same_rows(revenue_forecast(perturbed_df, FORECAST_CUTOFF), expected_df)


def test_forecast_trains_on_full_booking_history():
    old_facts_df = facts(
        {"booking_date": FORECAST_CUTOFF - timedelta(weeks=100), "total_amount": 100}
    )
    assert values(
        revenue_forecast(old_facts_df, FORECAST_CUTOFF),
        "count_if(forecast_revenue > 0)",
    ) == [4]


def test_baseline_is_30_day_average_including_days_without_bookings():
    amounts_by_date = {
        "2026-02-16": 999,
        "2026-02-17": 40,
        "2026-03-18": 20,
        "2026-03-19": 7,
    }
    facts_df = facts(
        *[
            {"booking_date": day, "total_amount": amount}
            for day, amount in amounts_by_date.items()
        ]
    )
    forecast_df = revenue_forecast(facts_df, FORECAST_CUTOFF, horizon_days=1)
    assert values(
        forecast_df, "booking_category", "actual_revenue", "baseline_revenue"
    ) == [
        ("Dining", "0.00", 0),
        ("Events", "7.00", 2),
        ("Movies", "0.00", 0),
    ]
