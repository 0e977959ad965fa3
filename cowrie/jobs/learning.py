"""Predictive jobs built on Spark MLlib: purchase failure and user churn.

Feature building is DataFrame aggregation; training is MLlib's distributed
logistic regression, so neither step gathers the data on the driver.  Both
jobs hold out by time: they train on an earlier period and score a later one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.jobs.common import dimension, staged_unique
from cowrie.jobs.reports import activity

HOLDOUT_START = "2024-07-01 00:00:00"


def _category(c: str) -> F.Column:
    # MLlib feature names cannot be empty, so blank and NULL get labels.
    col = F.col(c)
    return F.when(col.isNull(), F.lit("(missing)")).when(col == "", F.lit("(blank)")).otherwise(col)


def vas_failure_classifier(spark: SparkSession, location: str, holdout_start: str = HOLDOUT_START) -> DataFrame:
    """Predict whether a service purchase fails from provider, service,
    amount, retries and hour of day; train on purchases created before
    ``holdout_start`` and score every purchase created on or after it.

    Completion times, error messages and API responses are never used: they
    are only known after the outcome."""
    s = staged_unique(spark, location, "raw_vas_transactions", ("vas_id", "service_type_norm", "provider_norm", "amount_num", "status_norm", "retry_count_int", "created_at_ts")).where(
        F.col("status_norm").isin("success", "failed") & F.col("created_at_ts").isNotNull()
    )
    amount = F.col("amount_num").cast("double")
    rows = s.select(
        "vas_id",
        "created_at_ts",
        (F.col("status_norm") == "failed").cast("int").alias("label"),
        _category("provider_norm").alias("provider"),
        _category("service_type_norm").alias("service"),
        F.hour("created_at_ts").cast("string").alias("hour"),
        F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        amount.isNull().cast("double").alias("amount_missing"),
        F.coalesce(F.col("retry_count_int").cast("double"), F.lit(0.0)).alias("retries"),
        F.col("retry_count_int").isNull().cast("double").alias("retries_missing"),
    ).withColumn("label_d", F.col("label").cast("double"))
    cut = F.lit(holdout_start).cast("timestamp_ntz")
    train = rows.where(F.col("created_at_ts") < cut)
    score = rows.where(F.col("created_at_ts") >= cut)

    cats = ["provider", "service", "hour"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"))
    stages.append(
        VectorAssembler(
            inputCols=[f"{c}_oh" for c in cats] + ["log_amount", "amount_missing", "retries", "retries_missing"],
            outputCol="features",
        )
    )
    stages.append(LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=100, regParam=0.001))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.select("vas_id", "label", vector_to_array("probability")[1].alias("p_failure"))


def churn_features(activity: DataFrame, snapshot: dt.date, horizon_days: int) -> DataFrame:
    """Per user active in the ``horizon_days`` before ``snapshot``: recency,
    frequency, tenure and channel breadth as of the snapshot, and whether the
    user had no activity in the ``horizon_days`` after it (``churned``)."""
    snap = F.lit(str(snapshot)).cast("timestamp_ntz")
    start = F.timestamp_add("DAY", F.lit(-horizon_days), snap)
    end = F.timestamp_add("DAY", F.lit(horizon_days), snap)
    at = F.col("at")
    feats = activity.groupBy("user_ref").agg(
        F.max(F.when(at < snap, at)).alias("last_before"),
        F.min(F.when(at < snap, at)).alias("first_before"),
        F.count_if((at >= start) & (at < snap)).alias("txns_window"),
        F.count_if((at >= F.timestamp_add("DAY", F.lit(-30), snap)) & (at < snap)).alias("txns_30d"),
        F.count_distinct(F.when((at >= start) & (at < snap), F.col("role"))).alias("channels"),
        F.count_if((at >= snap) & (at < end)).alias("txns_after"),
    )
    return feats.where(F.col("txns_window") > 0).select(
        F.col("user_ref").alias("user_id"),
        F.lit(snapshot).cast("date").alias("snapshot"),
        F.timestamp_diff("DAY", F.col("last_before"), snap).cast("int").alias("recency_days"),
        F.timestamp_diff("DAY", F.col("first_before"), snap).cast("int").alias("tenure_days"),
        F.col("txns_window").alias("txns_90d"),
        "txns_30d",
        F.col("channels").cast("int").alias("channels"),
        (F.col("txns_after") == 0).alias("churned"),
    )


def user_churn_prediction(
    spark: SparkSession,
    location: str,
    snapshot: str = "2024-10-01",
    horizon_days: int = 90,
) -> DataFrame:
    """Probability that each known user active in the 90 days before ``snapshot``
    makes no transaction in the 90 days after it.

    The model is trained on the same features one horizon earlier, whose
    outcome is already known at ``snapshot``; the scored snapshot also carries
    the outcome observed so far for evaluation."""
    events = activity(spark, location).where(
        (F.col("role") != "p2p_received") & F.col("user_ref").isNotNull() & F.col("at").isNotNull()
    )
    users = dimension(spark, location).where("user_id != ''").select(F.col("user_id").alias("user_ref"))
    events = events.join(users, "user_ref", "left_semi")
    snap = dt.date.fromisoformat(snapshot)
    train = churn_features(events, snap - dt.timedelta(days=horizon_days), horizon_days)
    score = churn_features(events, snap, horizon_days)
    numeric = ["recency_days", "tenure_days", "txns_90d", "txns_30d", "channels"]

    def prepare(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            *[F.log1p(F.col(c).cast("double")).alias(f"f_{c}") for c in numeric],
            F.col("churned").cast("double").alias("label_d"),
        )

    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in numeric], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=100, regParam=0.001)
    model = Pipeline(stages=[assembler, lr]).fit(prepare(train))
    scored = model.transform(prepare(score))
    return scored.select(
        "user_id", "snapshot", "recency_days", "tenure_days", "txns_90d", "txns_30d", "channels",
        vector_to_array("probability")[1].alias("p_churn"),
        F.col("churned").alias("churned_observed"),
    )
