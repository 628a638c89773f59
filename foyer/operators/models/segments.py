"""Cluster customers into segments by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from foyer.operators.frames import project
from foyer.operators.reports.customers import compute_rfm
from foyer.sources.scratch import materialize

# Log-transform the features so that a few outlier accounts do not form their own clusters.
FEATURES = {
    f"log_{name}": f"log1p(greatest({name}, 0))"
    for name in ("recency_days", "frequency", "monetary")
}


def cluster_customers(
    facts: DataFrame, as_of: date, num_segments: int = 4, seed: int = 7
) -> DataFrame:
    """Assign each customer a `segment` using k-means on standardized RFM features. Segment IDs are arbitrary."""
    rfm = materialize(compute_rfm(facts, as_of))
    features = project(rfm, "*", **FEATURES)
    (has_distinct_points,) = features.selectExpr(
        " OR ".join(f"min({name}) < max({name})" for name in FEATURES)
    ).first()
    if not has_distinct_points:
        # Spark's k-means fails with fewer than two distinct points.
        return project(rfm, "*", segment="0")
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*rfm.columns, "segment")
    )
