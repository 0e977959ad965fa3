"""Approximate analytics with mergeable sketches.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per group and
``percentile_approx`` a quantile summary; both are built per partition and
merged, so the shuffle carries one small sketch per group and task instead of
the distinct values.  The relative standard deviation and accuracy are chosen
so the estimates stay inside the documented error bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.jobs.common import month_of, staged

# 1% relative standard deviation: precision-14 HyperLogLog++ registers,
# which keep a 5% bound at more than four standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct active user ids per UTC day of creation across all
    channels (P2P senders and receivers both count)."""
    refs = [
        staged(spark, location, "raw_lightning_txn").select(F.col("user_id").alias("u"), F.col("created_ts").alias("t")),
        staged(spark, location, "raw_onchain_txn").select(F.col("user_id").alias("u"), F.col("created_at_ts").alias("t")),
        staged(spark, location, "raw_vas_transactions").select(F.col("user_id").alias("u"), F.col("created_at_ts").alias("t")),
        staged(spark, location, "raw_p2p_transactions").select(F.col("sender_id").alias("u"), F.col("created_at_ts").alias("t")),
        staged(spark, location, "raw_p2p_transactions").select(F.col("receiver_id").alias("u"), F.col("created_at_ts").alias("t")),
    ]
    act = refs[0]
    for r in refs[1:]:
        act = act.unionByName(r)
    act = act.where(F.col("u").isNotNull() & F.col("t").isNotNull())
    return act.groupBy(F.col("t").cast("date").alias("day")).agg(
        F.approx_count_distinct("u", DISTINCT_RSD).cast("double").alias("approx_users")
    )


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful amounts per
    channel and currency, with exact row counts."""
    parts = [
        staged(spark, location, "raw_lightning_txn")
        .where(F.col("status_norm") == "settled")
        .select(F.lit("lightning").alias("channel"), F.lit("BTC").alias("currency"), F.col("amount_btc_num").alias("amount")),
        staged(spark, location, "raw_onchain_txn")
        .where(F.col("status_norm") == "completed")
        .select(F.lit("onchain").alias("channel"), F.col("currency_norm").alias("currency"), F.col("amount_num").alias("amount")),
        staged(spark, location, "raw_p2p_transactions")
        .where(F.col("status_norm") == "completed")
        .select(F.lit("p2p").alias("channel"), F.col("currency_norm").alias("currency"), F.col("amount_num").alias("amount")),
        staged(spark, location, "raw_vas_transactions")
        .where(F.col("status_norm") == "success")
        .select(F.lit("vas").alias("channel"), F.col("currency_norm").alias("currency"), F.col("amount_num").alias("amount")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(F.col("amount").isNotNull()).withColumn("amount", F.col("amount").cast("double"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("channel", "currency").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "channel", "currency", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_distinct_destinations(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct Lightning destination nodes per month, with exact
    payment counts."""
    s = staged(spark, location, "raw_lightning_txn").where(
        F.col("destination").isNotNull() & F.col("created_ts").isNotNull()
    )
    return s.groupBy(month_of("created_ts").alias("month")).agg(
        F.approx_count_distinct("destination", DISTINCT_RSD).cast("double").alias("approx_destinations"),
        F.count(F.lit(1)).alias("payments"),
    )


def frequent_values(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """``column`` and ``n`` of each value that at least ``min_share`` of the rows have,
    however many there are; their number is at most 1 / ``min_share``.

    Counts come from a partially aggregated group-by, so a value that a third of all rows
    have is added up before the shuffle, and they are exact."""
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(min_share))


def approx_top_destinations(spark: SparkSession, location: str, min_share: float = 0.01) -> DataFrame:
    """Destination nodes that receive at least ``min_share`` of settled payments."""
    settled = staged(spark, location, "raw_lightning_txn").where((F.col("status_norm") == "settled") & F.col("destination").isNotNull())
    return frequent_values(settled, "destination", min_share).withColumnRenamed("n", "est_payments")
