"""Logistic regression on categorical features."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.sources.workspace import materialize

# Feature hashing avoids building a vocabulary, and unseen values simply have no learned weight.
NUM_HASHED_FEATURES = 1 << 13
# L2 regularization shrinks the weights of rare values towards 0.
RIDGE_PENALTY = 5e-4
MAX_ITERATIONS = 40
TOLERANCE = 1e-4


def traits(features: Mapping[str, Column]) -> Column:
    """Return an array with a hash of each feature's name and value. Null is its own category."""
    return F.array(
        *(F.xxhash64(F.lit(name), value) for name, value in features.items())
    )


def log2_bucket(count: Column | str) -> Column:
    """Bucket a count on a log2 scale: 0 for 0, 1 for 1, 2 for 2-3, 3 for 4-7 and so on."""
    return F.coalesce(F.floor(F.log2(count)) + 1, F.lit(0))


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model over the hashed features produced by ``traits``."""

    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, examples: DataFrame, features: Column, label: Column) -> LogisticModel:
        """Fit the model on examples with a boolean label.

        Identical examples are aggregated first, so each iteration reads one weighted row per
        distinct combination. One example with no features is added per class, which keeps the fit
        well-defined when the training set is empty or contains only one class.
        """
        pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
            F.array().cast("array<bigint>").alias("traits"), F.col("id").alias("label")
        )
        weighted_examples = (
            pseudo_examples.union(examples.select(features, label.cast("bigint")))
            .groupBy("traits", "label")
            .count()
        )
        hashing_tf = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=NUM_HASHED_FEATURES
        )
        model = LogisticRegression(
            weightCol="count",
            regParam=RIDGE_PENALTY,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(hashing_tf.transform(materialize(weighted_examples)))
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def chance(self, features: Column) -> Column:
        """Return the predicted probability as a column expression, without building ML vectors.

        ``hash`` is the same MurmurHash3 that ``HashingTF`` uses to assign feature indices.
        """
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        log_odds = F.aggregate(
            features,
            F.lit(self.intercept),
            lambda acc, feature: acc
            + weights[F.pmod(F.hash(feature), F.lit(NUM_HASHED_FEATURES))],
        )
        return 1 / (1 + F.exp(-log_odds))
