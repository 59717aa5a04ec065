"""Shared Spark ML helpers for logistic regression and k-means clustering."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tradeledger.functions.expressions import aliased_columns
from tradeledger.threads import map_concurrently

_POINTS_PER_TASK = 20_000
# KMeans fails unless initialization samples k distinct points, which takes many steps on small datasets.
_SEEDING_DRAWS = 10


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column built from numeric or boolean expressions, which must be non-null."""
    values = ", ".join(f"double({feature})" for feature in features)
    return df.withColumn("features", array_to_vector(expr(f"array({values})")))


def predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    label: str,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression on ``training_df`` and add the probability of ``label`` to ``scoring_df``.

    If either class is missing from the training data, no model is fitted and every row gets the smoothed base rate.
    """
    n_rows, n_positive = training_df.agg(
        *aliased_columns(n_all="count(*)", n_true=f"count_if({label})")
    ).first()
    if n_positive in (0, n_rows):
        return scoring_df.withColumn(output_col, lit((n_positive + 1) / (n_rows + 2)))
    examples = with_features(training_df, features).selectExpr(
        "features", f"double({label}) AS label"
    )
    model = LogisticRegression(regParam=1 / n_rows, maxIter=40, tol=1e-4).fit(examples)
    scored = model.transform(with_features(scoring_df, features))
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def assign_clusters(
    accounts: DataFrame, k: int, output_col: str, starts: int = 1, max_steps: int = 100
) -> DataFrame:
    """Replace each account's ``features`` with its cluster id from the lowest-cost of ``starts`` k-means runs."""
    n_rows, n_distinct = accounts.agg(
        *aliased_columns(
            n_rows="count(*)", n_points="count(DISTINCT xxhash64(features))"
        )
    ).first()
    if min(k, n_distinct) < 2:
        return accounts.drop("features").withColumn(output_col, lit(0))
    # Initial centroids are sampled by row position, so partition and sort deterministically for reproducible clusters.
    points = accounts.repartition(
        math.ceil(n_rows / _POINTS_PER_TASK), "account_id"
    ).sortWithinPartitions("account_id")

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=min(k, n_distinct),
            seed=seed,
            initSteps=_SEEDING_DRAWS,
            maxIter=max_steps,
            tol=1e-2,
        ).fit(points)

    best_model = min(
        map_concurrently(fit, range(starts)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.setPredictionCol(output_col).transform(accounts).drop("features")
