"""Star-schema load jobs: first builds, incremental loads, refreshes and
recovery.  Each job writes into a fresh table store and returns what it
built, read back from storage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from cowrie.jobs import AS_OF, LANDING_CUT
from cowrie.operators.dedup import DIGEST_HI, DIGEST_LO, same_rows, with_row_digest
from cowrie.plans import facts as FX
from cowrie.plans.star import DIMENSION_TABLE, STAR_TABLES, StarBuilder
from cowrie.sources.schemas import LOADER_COLUMN
from cowrie.sources.tables import TableStore, new_run_dir, remove_marker


def new_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


def builder(spark: SparkSession, location: str, store: TableStore, landed_before=None, as_of: str = AS_OF) -> StarBuilder:
    return StarBuilder(spark, location, store, as_of=as_of, landed_before=landed_before)


# -- the dimension ---------------------------------------------------------

def build_dim_user(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    """Rebuild the user dimension in full and return the written table."""
    return builder(spark, location, new_store(spark, "dim")).build_dimension()


# -- first builds ----------------------------------------------------------

def _first_build(spark: SparkSession, location: str, spec: FX.FactSpec) -> DataFrame:
    b = builder(spark, location, new_store(spark, spec.table))
    b.run(facts=(spec,))
    return b.read_fact(spec)


def load_fact_lightning(spark: SparkSession, location: str) -> DataFrame:
    """First build of the Lightning fact (dimension written first)."""
    return _first_build(spark, location, FX.LIGHTNING)


def load_fact_onchain(spark: SparkSession, location: str) -> DataFrame:
    """First build of the on-chain fact."""
    return _first_build(spark, location, FX.ONCHAIN)


def load_fact_p2p(spark: SparkSession, location: str) -> DataFrame:
    """First build of the P2P fact, enriched for sender and receiver."""
    return _first_build(spark, location, FX.P2P)


def load_fact_vas(spark: SparkSession, location: str) -> DataFrame:
    """First build of the airtime/data/bills fact."""
    return _first_build(spark, location, FX.VAS)


# -- incremental loads -----------------------------------------------------

def incremental_load(
    spark: SparkSession,
    location: str,
    spec: FX.FactSpec,
    landing_cut: str = LANDING_CUT,
    lookback: dt.timedelta | None = None,
) -> DataFrame:
    """First-build ``spec`` from the rows landed before ``landing_cut``, then
    run one incremental load over everything landed, and return the fact."""
    store = new_store(spark, f"{spec.table}-incremental")
    builder(spark, location, store, landed_before=landing_cut).run(facts=(spec,))
    later = builder(spark, location, store)
    later.run(facts=(spec,), lookback=lookback)
    return later.read_fact(spec)


def incremental_fact_lightning(spark: SparkSession, location: str) -> DataFrame:
    """Incremental Lightning load: replace by lightning_id, append newer payments."""
    return incremental_load(spark, location, FX.LIGHTNING)


def incremental_fact_onchain(spark: SparkSession, location: str) -> DataFrame:
    """Incremental on-chain load by transaction_id against the fact's created_date."""
    return incremental_load(spark, location, FX.ONCHAIN)


def incremental_fact_p2p(spark: SparkSession, location: str) -> DataFrame:
    """Incremental P2P load by txn_id."""
    return incremental_load(spark, location, FX.P2P)


def incremental_fact_vas(spark: SparkSession, location: str) -> DataFrame:
    """Incremental VAS load by vas_id."""
    return incremental_load(spark, location, FX.VAS)


def late_row_lookback_load(spark: SparkSession, location: str, lookback_days: int = 3) -> DataFrame:
    """Incremental VAS load that also re-reads rows created up to
    ``lookback_days`` before the mark, so late landings and status changes
    inside that window are picked up and replace older versions."""
    return incremental_load(spark, location, FX.VAS, lookback=dt.timedelta(days=lookback_days))


def missed_rows(now: StarBuilder, spec: FX.FactSpec, previous_keys: DataFrame, landing_cut: str) -> DataFrame:
    """Raw rows whose values the stored fact lacks, with the reason (see
    :func:`missed_rows_report`).  ``previous_keys`` holds the keys of the fact before its
    incremental run.

    Rows are compared by a digest of the fact's columns, without those of the users."""
    own = [c for c in spec.columns if not c.endswith(("username", "country", "account_type"))]
    no_users = now.store.read(DIMENSION_TABLE).limit(0)
    staged = FX.BUILDERS[spec.table](now.staged(spec.source, extra=(LOADER_COLUMN,)), no_users, carry=(LOADER_COLUMN,))
    stored = with_row_digest(now.read_fact(spec).select(*own)).select(DIGEST_HI, DIGEST_LO).distinct()
    missing = with_row_digest(staged, own).join(stored, [DIGEST_HI, DIGEST_LO], "left_anti")
    known = previous_keys.where(F.col(spec.key).isNotNull()).select(F.col(spec.key).alias("_known")).distinct()
    missing = missing.join(known, F.col(spec.key) == F.col("_known"), "left")
    reason = (
        F.when(F.col(LOADER_COLUMN) < F.lit(landing_cut).cast("timestamp_ntz"), "replaced")
        .when(F.col(spec.cursor).isNull(), "null_cursor")
        .when(F.col("_known").isNotNull(), "superseded")
        .otherwise("late")
    )
    return missing.select(
        F.lit(spec.table).alias("fact_name"), F.col(spec.key).alias("row_key"), F.col(spec.cursor).alias("cursor_value"), reason.alias("reason")
    )


def missed_rows_report(spark: SparkSession, location: str, landing_cut: str = LANDING_CUT) -> DataFrame:
    """Raw rows that a fact lacks after a first build over rows landed before
    ``landing_cut`` and one incremental run over everything.

    ``replaced`` rows were loaded once, until a newer row with their key took their place.
    The others landed later and were never loaded: ``null_cursor`` without a creation
    time, ``superseded`` if they are later versions of a loaded row that weren't created
    after the mark, ``late`` if they are new but were created before it."""
    store = new_store(spark, "missed")
    first = builder(spark, location, store, landed_before=landing_cut)
    first.run()
    previous = {spec.table: first.read_fact(spec).select(spec.key) for spec in FX.FACTS}
    now = builder(spark, location, store)
    now.run()
    reports = [missed_rows(now, spec, previous[spec.table], landing_cut) for spec in FX.FACTS]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def backfill_fact_month(spark: SparkSession, location: str, month: str = "2024-03") -> DataFrame:
    """Rebuild one creation month of the VAS fact from raw data; the other
    month partitions of the stored fact are left as they are."""
    b = builder(spark, location, new_store(spark, "backfill"))
    b.run(facts=(FX.VAS,))
    b.rebuild_month(FX.VAS, month, b.store.read(DIMENSION_TABLE))
    return b.read_fact(FX.VAS)


# -- whole-star runs -------------------------------------------------------

def build_star_schema(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """The entry point: build (or incrementally refresh) the dimension and all
    four facts, and return the row count of each table after the run."""
    store = TableStore(spark, warehouse) if warehouse else new_store(spark, "star")
    b = builder(spark, location, store)
    b.run()
    return b.row_counts()


def full_refresh_star(spark: SparkSession, location: str, landing_cut: str = LANDING_CUT) -> DataFrame:
    """Rebuild every fact from scratch over all raw rows, discarding existing
    fact rows (here: a star first built from rows landed before
    ``landing_cut``) and the user attributes they were loaded with."""
    store = new_store(spark, "refresh")
    builder(spark, location, store, landed_before=landing_cut).run()
    b = builder(spark, location, store)
    b.run(full_refresh=True)
    return b.row_counts()


def strict_star_refresh(spark: SparkSession, location: str, landing_cut: str = LANDING_CUT) -> DataFrame:
    """Refresh the star in strict mode and report what became of each table.

    The previous star was built in the usual mode from rows landed before
    ``landing_cut``.  Tables with unconvertible values in a column they keep are
    ``stopped`` and hold their previous rows; the others are ``loaded``.  ``bad_rows``
    counts the raw rows with such values."""
    store = new_store(spark, "strict")
    builder(spark, location, store, landed_before=landing_cut).run()
    b = builder(spark, location, store)
    actions = b.run(full_refresh=True, strict=True)
    outcomes = [
        (name, "stopped" if action == "stopped" else "loaded", b.stopped[name].rows if name in b.stopped else 0)
        for name, action in actions.items()
    ]
    outcomes = spark.createDataFrame(outcomes, "table_name string, outcome string, bad_rows long")
    return outcomes.join(b.row_counts(), "table_name")


def _facts_as_bags(store: TableStore) -> dict[str, DataFrame]:
    return {spec.table: FX.without_partition(store.read(spec.table), spec) for spec in FX.FACTS}


def rerun_no_new_rows(spark: SparkSession, location: str) -> DataFrame:
    """Build the star, run the incremental load again on the same raw data,
    and report per fact how many rows the second run changed (expected 0)."""
    store = new_store(spark, "rerun")
    b = builder(spark, location, store)
    b.run()
    before_counts = {name: df.count() for name, df in _facts_as_bags(store).items()}
    before_versions = {spec.table: store.current_version(spec.table) for spec in FX.FACTS}
    b.run()
    rows = []
    for spec in FX.FACTS:
        after = FX.without_partition(store.read(spec.table), spec)
        original = FX.without_partition(spark.read.parquet(before_versions[spec.table]), spec)
        # An unchanged version holds the same files, so no row can differ.
        same = store.current_version(spec.table) == before_versions[spec.table]
        changed = 0 if same else after.exceptAll(original).count()
        rows.append((spec.table, before_counts[spec.table], after.count(), changed))
    schema = StructType(
        [
            StructField("table_name", StringType()),
            StructField("rows_before", LongType()),
            StructField("rows_after", LongType()),
            StructField("rows_changed", LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def resume_after_stop(spark: SparkSession, location: str) -> DataFrame:
    """Rehearse a stopped star build and its restart.

    The dimension and the Lightning and on-chain facts are written, the P2P
    fact is left half written (files without a success marker) and the VAS
    fact is missing.  Running the build again must finish the star without
    duplicating completed facts or reading the partial one; each table is
    compared, as a bag of rows, with an uninterrupted build."""
    clean = new_store(spark, "clean")
    builder(spark, location, clean).run()

    stopped = new_store(spark, "stopped")
    b = builder(spark, location, stopped)
    dim = b.build_dimension()
    for spec in (FX.LIGHTNING, FX.ONCHAIN):
        b.load_fact(spec, dim)
    partial = stopped.write(b.first_build(FX.P2P, dim), FX.P2P.table, [FX.PARTITION_COLUMN])
    remove_marker(spark, partial)

    builder(spark, location, stopped).run()

    rows = []
    for name in STAR_TABLES:
        got, want = stopped.read(name), clean.read(name)
        rows.append((name, got.count(), same_rows(got, want)))
    schema = StructType(
        [
            StructField("table_name", StringType()),
            StructField("row_count", LongType()),
            StructField("equal_to_clean_run", BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def fact_freshness(spark: SparkSession, location: str) -> DataFrame:
    """Load state of each first-built fact: its high-water mark, row count and
    the rows whose cursor is NULL (never reloaded incrementally)."""
    store = new_store(spark, "freshness")
    b = builder(spark, location, store)
    b.run()
    parts = []
    for spec in FX.FACTS:
        fact = b.read_fact(spec)
        parts.append(
            fact.agg(
                F.max(spec.cursor).alias("high_water_mark"),
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col(spec.cursor).isNull()).alias("null_cursor_rows"),
            ).select(F.lit(spec.table).alias("fact_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
