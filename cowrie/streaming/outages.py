"""Live alerts on service providers that are down.

An outage is a run of a provider's failed purchases without a success in between, by
creation time.  Purchases may land up to :data:`TOLERANCE` after or before their creation
time, so recent runs can still grow, split or end.  Each micro-batch therefore writes

* ``outages``: runs that no later row can change, added to those of earlier batches, and
  the present state of the others;
* ``pending``: the state that the next batch needs, which is the rows created within the
  tolerance of the last landing time, and one summary row for each provider whose run began
  before.  All else is dropped.

Both are parts of one version folder, numbered by the batch and valid once Spark has
committed it.  A restart from the checkpoint thus neither loses nor repeats an outage.
Landing files must arrive in order of landing time; rows that come too late for that are
left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cowrie.operators.dedup import DIGEST_HI, DIGEST_LO, with_row_digest
from cowrie.plans.staging import stage_vas
from cowrie.sources.schemas import LOADER_COLUMN, RAW_COLUMNS
from cowrie.sources.tables import SUCCESS_MARKER, list_dir, path_exists, version_number
from cowrie.streaming.facts import read_landing

#: Longest time between a purchase's creation and its landing, either way.
TOLERANCE = "INTERVAL 2 HOURS"
#: Fewest failures in a row that are an outage.
FAILURES = 5

OUTAGE_SCHEMA = "provider string, started_at timestamp_ntz, last_failure_at timestamp_ntz, failures long, recovered_at timestamp_ntz"
#: Purchases, or a run of failures that began before all purchases still kept.
PENDING_SCHEMA = (
    f"provider string, first_at timestamp_ntz, last_at timestamp_ntz, failures long, "
    f"{LOADER_COLUMN} timestamp_ntz, {DIGEST_HI} long, {DIGEST_LO} long"
)


def decided_purchases(raw: DataFrame) -> DataFrame:
    """Failed and successful purchases (``failures`` 1 or 0) of raw VAS rows that landed
    within the tolerance of their creation time."""
    digested = with_row_digest(raw, [*RAW_COLUMNS["raw_vas_transactions"], LOADER_COLUMN])
    created, landed, tolerance = F.col("created_at_ts"), F.col(LOADER_COLUMN), F.expr(TOLERANCE)
    rows = stage_vas(digested, extra=(LOADER_COLUMN, DIGEST_HI, DIGEST_LO)).where(
        F.col("status_norm").isin("success", "failed") & (F.col("provider_norm") != "") & created.between(landed - tolerance, landed + tolerance)
    )
    return rows.select(
        F.col("provider_norm").alias("provider"), created.alias("first_at"), created.alias("last_at"),
        (F.col("status_norm") == "failed").cast("long").alias("failures"), LOADER_COLUMN, DIGEST_HI, DIGEST_LO,
    )


def failure_runs(purchases: DataFrame) -> DataFrame:
    """Longest runs of failures without a success, in the columns of outages.  A moment
    with a success belongs to no run.

    Purchases are added up by moment first, so the window over a busy provider holds
    each moment once."""
    moments = purchases.groupBy("provider", "first_at", "last_at").agg(F.sum("failures").alias("failures"), F.bool_or(F.col("failures") == 0).alias("works"))
    from_the_end = Window.partitionBy("provider").orderBy(F.desc("first_at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_success = F.min(F.when(F.col("works"), F.col("first_at"))).over(from_the_end)
    failing = moments.withColumn("recovered_at", next_success).where("NOT works")
    runs = failing.groupBy("provider", "recovered_at").agg(F.min("first_at").alias("started_at"), F.max("last_at").alias("last_failure_at"), F.sum("failures").alias("failures"))
    return runs.select("provider", "started_at", "last_failure_at", "failures", "recovered_at")


def outages(raw: DataFrame) -> DataFrame:
    """All outages in a whole table of raw VAS rows."""
    return failure_runs(decided_purchases(raw).dropDuplicates([DIGEST_HI, DIGEST_LO])).where(F.col("failures") >= FAILURES)


def _changeable_from(purchases: DataFrame) -> Column:
    """The earliest creation time that rows landing later can have."""
    last = purchases.agg(F.max(LOADER_COLUMN).cast("string")).first()[0]
    return F.lit(last).cast("timestamp_ntz") - F.expr(TOLERANCE)


def _version(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/v{batch_id + 1:06d}-batch"


def _read(spark: SparkSession, version: str, part: str) -> DataFrame:
    schema = PENDING_SCHEMA if part == "pending" else OUTAGE_SCHEMA
    if not path_exists(spark, f"{version}/part={part}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{version}/part={part}")


def _complete_versions(spark: SparkSession, root: str) -> list[str]:
    names = sorted((v for v in list_dir(spark, root) if v.startswith("v")), key=version_number)
    return [f"{root.rstrip('/')}/{v}" for v in names if path_exists(spark, f"{root.rstrip('/')}/{v}/{SUCCESS_MARKER}")]


def apply_batch(root: str, batch: DataFrame, batch_id: int) -> None:
    """Bring the outages under ``root`` up to date with one micro-batch of raw rows."""
    spark, target = batch.sparkSession, _version(root, batch_id)
    if path_exists(spark, f"{target}/{SUCCESS_MARKER}"):
        return
    earlier = [v for v in _complete_versions(spark, root) if v < target]
    purchases = decided_purchases(batch)
    if earlier:
        pending = _read(spark, earlier[-1], "pending")
        in_time = F.col("first_at") >= _changeable_from(pending)
        purchases = pending.unionByName(purchases.where(F.coalesce(in_time, F.lit(True))))
    # Summaries have no digest, and each provider has at most one.
    purchases = purchases.dropDuplicates(["provider", DIGEST_HI, DIGEST_LO]).persist()
    try:
        _write_version(purchases, target)
    finally:
        purchases.unpersist()


def _write_version(purchases: DataFrame, target: str) -> None:
    """Write the outages and the pending rows that follow from ``purchases``."""
    changeable = _changeable_from(purchases)
    runs = failure_runs(purchases).where(F.col("failures") >= FAILURES)
    part = F.when(F.col("recovered_at") < changeable, "closed").otherwise("open")
    unfinished = failure_runs(purchases.where(F.col("first_at") < changeable)).where("recovered_at IS NULL")
    summaries = unfinished.select("provider", F.col("started_at").alias("first_at"), F.col("last_failure_at").alias("last_at"), "failures")
    pending = purchases.where(F.col("first_at") >= changeable).unionByName(summaries, allowMissingColumns=True)
    result = runs.withColumn("part", part).unionByName(pending.withColumn("part", F.lit("pending")), allowMissingColumns=True)
    result.write.mode("overwrite").partitionBy("part").parquet(target)


def read_outages(spark: SparkSession, root: str) -> DataFrame:
    """The outages known so far; one that is still open has no ``recovered_at``, and
    recent ones may still change."""
    versions = _complete_versions(spark, root)
    parts = [f"{v}/part=closed" for v in versions] + [f"{v}/part=open" for v in versions[-1:]]
    parts = [p for p in parts if path_exists(spark, p)]
    return spark.read.schema(OUTAGE_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], OUTAGE_SCHEMA)


def start_outage_alerts(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the outages under ``root`` up to date with the files that land in
    ``landing_dir``: every ``processing_time``, or until all present files are read."""
    stream = read_landing(spark, landing_dir, "raw_vas_transactions", files_per_batch)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(lambda batch, batch_id: apply_batch(root, batch, batch_id))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()
