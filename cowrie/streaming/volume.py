"""Streaming hourly Lightning volume by direction and status.

Payments are grouped into one-hour tumbling windows of their creation time,
not their landing time, so a payment that lands days late still updates the
window it was created in.  Exact repeated raw rows are dropped first with a
streaming de-duplication on a 128-bit row digest, which keeps 16 bytes of
state per distinct row instead of the row itself.

The windows are ``timestamp_ntz`` wall-clock hours, which Spark cannot use as
a watermark, so the query keeps its state until the input ends and emits the
complete result each trigger; ``foreachBatch`` writes that result as the
table version of the batch, so a restart rewrites at most the batch it was
in.  Configure the RocksDB state store provider for large state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cowrie.operators.dedup import DIGEST_HI, DIGEST_LO, with_row_digest
from cowrie.plans.staging import stage_lightning
from cowrie.sources.schemas import LOADER_COLUMN, RAW_COLUMNS
from cowrie.sources.tables import SUCCESS_MARKER, TableStore, path_exists
from cowrie.streaming.facts import read_landing

TABLE = "lightning_hourly_volume"


def hourly_volume(raw_stream: DataFrame) -> DataFrame:
    """The windowed aggregate over a raw Lightning stream (or batch)."""
    digested = with_row_digest(raw_stream, list(RAW_COLUMNS["raw_lightning_txn"]) + [LOADER_COLUMN])
    unique = digested.dropDuplicates([DIGEST_HI, DIGEST_LO])
    staged = stage_lightning(unique).where(F.col("created_ts").isNotNull())
    return staged.groupBy(
        F.window("created_ts", "1 hour").alias("w"), "txn_direction_norm", "status_norm"
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_sats_int").alias("sats")).select(
        F.col("w.start").alias("window_start"), "txn_direction_norm", "status_norm", "payments", "sats"
    )


def _write_complete(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    target = f"{store.table_dir(TABLE)}/v{batch_id + 1:06d}-batch"
    if path_exists(batch.sparkSession, f"{target}/{SUCCESS_MARKER}"):
        return
    batch.write.mode("overwrite").parquet(target)


def start_hourly_volume(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Run the hourly volume over the landing files until they are consumed."""
    stream = read_landing(spark, landing_dir, "raw_lightning_txn", files_per_batch)
    return (
        hourly_volume(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: _write_complete(store, batch, batch_id))
        .trigger(availableNow=True)
        .start()
    )
