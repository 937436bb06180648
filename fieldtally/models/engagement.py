"""Cluster voters by engagement: how often they were texted, called and reached."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.campaign import Campaign, Source
from fieldtally.operators.contacts import count_attempts_per_voter
from fieldtally.settings import AUTUMN_2020, Settings
from fieldtally.sources.schemas import VOTER_KEY
from fieldtally.sources.workspace import materialize

COUNTS = ["texts", "calls", "reached"]

# Spark ignores weights when choosing initial centroids, so a single outlier such as a catch-all
# voter would get its own cluster. Frequent points are replicated to about this many rows in total.
SEEDING_ROWS = 20_000


def engagement_clusters(
    spark: SparkSession,
    source: Source,
    settings: Settings = AUTUMN_2020,
    clusters: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return the contact counts and engagement cluster of every voter with a contact attempt.

    Runs k-means on log-transformed counts. There are few distinct combinations of counts, so the
    model is fitted on those, each weighted by its number of voters.
    """
    attempt_counts = count_attempts_per_voter(
        Campaign(spark, source, settings).named_touches, settings
    )
    voters = materialize(attempt_counts.select(*VOTER_KEY, *COUNTS))
    n_voters = voters.count()
    if n_voters == 0:
        return voters.withColumn("cluster", F.lit(0))

    features = array_to_vector(F.array(*map(F.log1p, COUNTS)))
    n_copies = F.ceil(F.col("count") / n_voters * SEEDING_ROWS).cast("int")
    weighted_points = (
        voters.groupBy(*COUNTS)
        .count()
        .orderBy(*COUNTS)
        .withColumn(
            "weight", F.explode(F.array_repeat(F.col("count") / n_copies, n_copies))
        )
        .withColumn("features", features)
    )
    k_means = KMeans(k=clusters, seed=seed, weightCol="weight", predictionCol="cluster")
    model = k_means.fit(materialize(weighted_points))
    return model.transform(voters.withColumn("features", features)).drop("features")
