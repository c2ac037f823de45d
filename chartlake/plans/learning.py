"""Models over audio features with Spark ML: sound-profile clusters and a
top-10 hit classifier. Both train on distributed data and score every
catalog track."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.audio import AUDIO_8, scaled_audio
from chartlake.plans.catalog import audio_data_load, track_data_load
from chartlake.plans.charts import global_weekly_chart_load

CLUSTERS = 6
SEED = 7
#: Models are fitted on tracks with all eight features.
COMPLETE = " and ".join(f"{c} is not null" for c in AUDIO_8)


def catalog_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Scaled features of every catalog track; those that never landed are null."""
    audio = audio_data_load(spark, root).select(F.col("id").alias("track_id"), *scaled_audio())
    return track_data_load(spark, root).select(F.col("id").alias("track_id")).join(audio, "track_id", "left")


def cluster_tracks(vectors: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Assign each vector row to one of ``k`` k-means clusters; adds ``cluster`` and ``distance``.

    Both are null for rows without all eight features, which the model does not see.
    The model is fitted with Spark ML; assignment is a native expression over
    the (few) fitted centres, so no model object travels with the tasks.
    """
    assembled = VectorAssembler(inputCols=AUDIO_8, outputCol="features").transform(vectors.filter(COMPLETE))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40).fit(assembled)
    dists = [F.struct(F.sqrt(sum(((F.col(c) - F.lit(float(centre[i]))) ** 2 for i, c in enumerate(AUDIO_8)),
                                  F.lit(0.0))).alias("d"), F.lit(j).alias("j"))
             for j, centre in enumerate(model.clusterCenters())]
    best = F.when(F.expr(COMPLETE), F.array_min(F.array(*dists)))
    return vectors.withColumn("_b", best).withColumn("cluster", F.col("_b.j")).withColumn(
        "distance", F.col("_b.d")).drop("_b")


def audio_feature_clusters(spark: SparkSession, root: str, k: int = CLUSTERS) -> DataFrame:
    """Sound-profile cluster of every catalog track.

    Columns: track_id, cluster, distance to the cluster centre, and the
    eight scaled features. Tracks that lack a feature have no cluster.
    """
    return cluster_tracks(catalog_vectors(spark, root), k).select(
        "track_id", F.col("cluster").cast("int").alias("cluster"), "distance", *AUDIO_8)


def hit_labels(spark: SparkSession, root: str) -> DataFrame:
    """All catalog tracks, labelled 1 when they ever reached the global top 10."""
    hits = (global_weekly_chart_load(spark, root).filter(F.col("rank") <= 10)
            .select("track_id").distinct().withColumn("label", F.lit(1.0)))
    return (catalog_vectors(spark, root).join(hits, "track_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0))))


def train_and_score(labelled: DataFrame, seed: int = SEED) -> DataFrame:
    """Fit a standardised logistic regression on ``label`` and score every row.

    Fitting is distributed Spark ML; scoring is the logistic function of the
    fitted coefficients as a native column expression. Rows without all eight
    features are not fitted on; a missing feature is scored at its mean.
    """
    assembled = VectorAssembler(inputCols=AUDIO_8, outputCol="raw").transform(labelled.filter(COMPLETE))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100).fit(
        scaler.transform(assembled))
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    w, b = model.coefficients.toArray(), float(model.intercept)
    margin = F.lit(b)
    for i, c in enumerate(AUDIO_8):
        if std[i] > 0:
            margin = margin + F.lit(float(w[i])) * (F.coalesce(c, F.lit(float(mean[i]))) - F.lit(float(mean[i]))) / F.lit(float(std[i]))
    return labelled.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


def hit_audio_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each catalog track reaches the global top 10, from its audio features.

    Columns: track_id, label (1 when it did), score (the model's probability)
    and predicted (score at least one half).
    """
    scored = train_and_score(hit_labels(spark, root))
    return scored.select("track_id", F.col("label").cast("int").alias("label"), "score",
                         (F.col("score") >= 0.5).alias("predicted"))
