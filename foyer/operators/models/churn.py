"""Predict customer churn."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from foyer.functions.dates import day
from foyer.operators.frames import aggregate, project
from foyer.operators.marts.customers import ACTIVITY_THRESHOLD_DAYS
from foyer.sources.scratch import materialize

HORIZON_DAYS = ACTIVITY_THRESHOLD_DAYS["At Risk"]

FEATURES = {
    "log_days_away": "log1p(days_since_last_booking)",
    "log_tenure": "log1p(tenure_days)",
    "log_visits": "log1p(visits)",
    "log_recent_visits": "log1p(recent_visits)",
    # Expected number of visits since the last booking, based on the customer's historical visit rate.
    "log_visits_missed": "log1p(days_since_last_booking * visits / (tenure_days - days_since_last_booking + 30))",
}


def predict_churn(
    facts: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each customer's probability of not booking within `horizon_days` after `cutoff`.

    A logistic regression is trained on customer snapshots from one horizon earlier, whose labels are known by the
    cutoff. Rows after the cutoff are used only to report the actual outcome in the `churned` column.
    """
    training_date = cutoff - timedelta(days=horizon_days)
    snapshots = materialize(
        _build_labeled_features(facts, [training_date, cutoff], horizon_days)
    )
    snapshots = project(snapshots, "*", **FEATURES, label="double(churned)")
    return project(
        snapshots.filter(f"seen_on = {day(cutoff)}"),
        "customer_id",
        "days_since_last_booking",
        "churned",
        churn_probability=_fit_logistic_regression(
            snapshots.filter(f"seen_on = {day(training_date)}")
        ),
    )


def _build_labeled_features(
    facts: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and a churn label for each customer and snapshot date."""
    visits = (
        facts.filter("customer_id IS NOT NULL")
        .select("customer_id", "booking_date")
        .distinct()
    )
    visits = project(
        visits, "*", seen_on=f"explode(array({', '.join(map(day, snapshot_dates))}))"
    )
    return aggregate(
        project(visits, "*", ago="datediff(seen_on, booking_date)"),
        ["customer_id", "seen_on"],
        days_since_last_booking="min(ago) FILTER (WHERE ago >= 0)",
        tenure_days="max(ago)",
        visits="count_if(ago >= 0)",
        recent_visits=f"count_if(ago >= 0 AND ago < {horizon_days})",
        churned=f"count_if(ago < 0 AND ago >= -{horizon_days}) = 0",
    ).filter("visits > 0")


def _fit_logistic_regression(training_data: DataFrame) -> str:
    """Fit the model and return the churn probability as a SQL expression over the features."""
    churned_count, total_count = training_data.selectExpr(
        "count_if(churned)", "count(*)"
    ).first()
    if churned_count in (0, total_count):
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed churn rate.
        return f"{(churned_count + 1) / (total_count + 2)!r}D"
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(training_data)
    # Regularization limits overfitting on small training sets and decreases as the sample size grows.
    model = LogisticRegression(regParam=5 / total_count, maxIter=50, tol=1e-6).fit(
        assembled
    )
    terms = [
        f"{float(weight)!r}D * {feature}"
        for weight, feature in zip(model.coefficients, FEATURES)
    ]
    return f"1 / (1 + exp(-({' + '.join([f'{model.intercept!r}D', *terms])})))"
