"""Models over warehouse tables with Spark MLlib: user behaviour segments
and application failure prediction.

Features are built with DataFrame aggregations (one row per user or per
application) and models are trained with MLlib's distributed estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlake.functions import day_of_week, hour_of_day, normalize_type, utc_day
from partlake.operators.apps import ENDED_STATES, current_reports

# Event types of the site, in the order their shares enter the features.
EVENT_TYPES = ["view", "click", "login", "logout", "search", "add_to_cart", "purchase"]


def user_features(events: DataFrame) -> DataFrame:
    """Per user: events, active days and the share of each event type."""
    base = events.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id", normalize_type("event_type").alias("t"), utc_day("timestamp").alias("day")
    )
    agg = base.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("day").alias("active_days"),
        *[F.count(F.when(F.col("t") == t, 1)).alias(f"n_{t}") for t in EVENT_TYPES],
    )
    return agg.select(
        "user_id", "events", "active_days",
        *[(F.col(f"n_{t}") / F.col("events")).alias(f"{t}_share") for t in EVENT_TYPES],
    )


def user_segments(events: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster users by event mix and activity (k-means on scaled features).

    Returns ``user_id, segment, events, active_days`` and the type shares.
    """
    feats = user_features(events).withColumn("log_events", F.log1p("events")).withColumn(
        "log_days", F.log1p("active_days")
    )
    cols = ["log_events", "log_days", *[f"{t}_share" for t in EVENT_TYPES]]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipe.fit(feats)
    out = model.transform(feats)
    return out.select("user_id", F.col("segment").cast("int").alias("segment"), "events", "active_days",
                      *[f"{t}_share" for t in EVENT_TYPES])


# Applications started before this instant train the model; later ones are predicted.
CLASSIFIER_SPLIT = "2024-03-01 00:00:00"


def application_features(reports: DataFrame) -> DataFrame:
    """Ended applications with their label and the allowed features."""
    cur = current_reports(reports).where(F.col("state").isin(ENDED_STATES) & F.col("started_at").isNotNull())
    return cur.select(
        "app_id", "started_at",
        F.when(F.col("final_status") == "FAILED", 1).otherwise(0).alias("label"),
        F.coalesce("queue", F.lit("(none)")).alias("queue"),
        "app_type", "user_name",
        F.col("memory_mb").cast("string").alias("memory"),
        F.col("vcores").cast("double").alias("vcores"),
        # Runs started at night (21:00-04:59) or at the weekend fail more often.
        ((hour_of_day("started_at") < 5) | (hour_of_day("started_at") >= 21)).cast("double").alias("night"),
        (day_of_week("started_at") >= 6).cast("double").alias("weekend"),
    )


def app_failure_classifier(reports: DataFrame, split: str = CLASSIFIER_SPLIT) -> DataFrame:
    """Failure probability of applications started on or after ``split``,
    from a logistic regression trained on those started before it.

    Few, coarse features (queue, type, container memory as a category, a
    night flag and a weekend flag) with ridge regularisation: finer ones
    (user, hour, weekday) over-fit the few thousand training applications.
    """
    feats = application_features(reports)
    cats = ["queue", "app_type", "memory"]
    pipe = Pipeline(stages=[
        *[StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats],
        OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["night", "weekend"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, maxIter=100),
    ])
    cut = F.lit(split).cast("timestamp_ntz")
    train = feats.where(F.col("started_at") < cut)
    test = feats.where(F.col("started_at") >= cut)
    model = pipe.fit(train)
    scored = model.transform(test)
    return scored.select("app_id", vector_to_array("probability")[1].alias("failure_probability"), "label")


def area_under_roc(scored: DataFrame, score: str = "failure_probability", label: str = "label") -> float:
    """Area under the ROC curve of ``score`` against a 0/1 ``label``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)))
