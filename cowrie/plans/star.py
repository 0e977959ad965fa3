"""Building and refreshing the star schema in a table store.

One run rebuilds the user dimension, writes it, reads it back, and then loads
each fact:

* first build (no complete version yet, or ``full_refresh``): every staged row;
* incremental load: staged rows created after the fact's high-water mark
  (optionally minus a lookback), upserted by the fact's key.

Every table is written as a new version (see :mod:`cowrie.sources.tables`),
so a failure leaves the previous tables readable, and a rerun after a stop
resumes naturally: completed facts take the incremental path (which finds
nothing newer and writes nothing) and missing facts are built in full.  A
version without its success marker is never read.

Values that can't be converted become NULL.  In strict mode they stop the load of
their table instead, which keeps its stored rows; the other tables are still loaded.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cowrie.operators.incremental import mark_value, newer_than, replaced_keys, upsert, without_keys
from cowrie.plans import facts as FX
from cowrie.plans.conversions import BadValueError, assert_convertible
from cowrie.plans.dimension import user_dimension
from cowrie.plans.staging import STAGERS
from cowrie.sources.raw import read_source, validate_raw_tables
from cowrie.sources.schemas import LOADER_COLUMN
from cowrie.sources.tables import TableStore, saved

DIMENSION_TABLE = "dim_user"
STAR_TABLES = (DIMENSION_TABLE,) + tuple(f.table for f in FX.FACTS)
#: Most replaced keys that are sent to every executor.
BROADCAST_KEYS = 500_000
#: Most stored rows that an incremental load sorts by month; more are copied month by month.
SORTED_ROWS = 1_000_000


@dataclass
class StarBuilder:
    """Builds the star for raw tables at ``raw_location`` into ``store``.

    ``landed_before`` replays the landing tables as they stood at a moment
    (rows with ``ingested_at`` earlier than it), which is how a past state is
    rebuilt for backfills and reconciliation.

    ``stopped`` holds, by table, what stopped a load in the last strict run."""

    spark: SparkSession
    raw_location: str
    store: TableStore
    as_of: dt.date | str
    landed_before: dt.datetime | str | None = None
    stopped: dict[str, BadValueError] = field(default_factory=dict)

    def raw(self, name: str) -> DataFrame:
        df = read_source(self.spark, self.raw_location, name)
        if self.landed_before is not None:
            df = df.where(F.col(LOADER_COLUMN) < F.lit(self.landed_before).cast("timestamp_ntz"))
        return df

    def staged(self, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
        raw = self.raw(name)
        if name == "raw_users":
            return STAGERS[name](raw, self.as_of, extra=extra)
        return STAGERS[name](raw, extra=extra)

    # -- dimension ---------------------------------------------------------
    def build_dimension(self) -> DataFrame:
        """Rebuild the dimension in full, write it, and return it as read back
        from storage, so every fact join reads the computed table once."""
        self.store.write(user_dimension(self.staged("raw_users")), DIMENSION_TABLE)
        return self.store.read(DIMENSION_TABLE)

    # -- facts -------------------------------------------------------------
    def first_build(self, spec: FX.FactSpec, dim: DataFrame) -> DataFrame:
        """Every staged row, ready to be written by month."""
        return FX.rows_by_month(self.staged(spec.source), dim, spec)

    def load_fact(
        self,
        spec: FX.FactSpec,
        dim: DataFrame,
        full_refresh: bool = False,
        lookback: dt.timedelta | None = None,
    ) -> str:
        """Load one fact and return what happened: ``first_build``,
        ``incremental`` or ``unchanged``."""
        previous = None if full_refresh else self.store.read(spec.table)
        if previous is None:
            self.store.write(self.first_build(spec, dim), spec.table, [FX.PARTITION_COLUMN])
            return "first_build"
        mark = mark_value(previous, spec.cursor)
        if mark is not None and lookback is not None:
            mark = mark - lookback
        batch_staged = newer_than(self.staged(spec.source), spec.staged_cursor, mark)
        if batch_staged.isEmpty():
            return "unchanged"
        replaced = saved(replaced_keys(previous, batch_staged, spec.key, FX.PARTITION_COLUMN), "replaced-keys")
        small = replaced.count() <= BROADCAST_KEYS
        if previous.count() > SORTED_ROWS:
            # Neither way of joining sorts the stored rows.
            keys = lambda month: replaced.where(month).hint("broadcast" if small else "shuffle_hash")
            kept = lambda month: without_keys(previous.where(month), keys(month), spec.key)
            self.store.write_beside(FX.rows_by_month(batch_staged, dim, spec), spec.table, FX.PARTITION_COLUMN, kept)
            return "incremental"
        merged = self.merged(spec, previous, batch_staged, dim, small=small, replaced=replaced)
        self.store.write(merged, spec.table, [FX.PARTITION_COLUMN])
        return "incremental"

    def merged(
        self, spec: FX.FactSpec, previous: DataFrame, batch_staged: DataFrame, dim: DataFrame, small: bool, replaced: DataFrame | None = None
    ) -> DataFrame:
        """The stored fact with a batch applied, ready to be written by month.

        If the batch replaces a ``small`` number of stored keys, these go to every task.
        Stored rows then are copied file by file, each within its month, and only the batch
        is shuffled, however large it is.  Otherwise they are joined by a shuffle, after
        which all rows are clustered by month anew."""
        if small:
            replaced = replaced_keys(previous, batch_staged, spec.key) if replaced is None else replaced
            kept = without_keys(previous, F.broadcast(replaced), spec.key)
            return kept.unionByName(FX.rows_by_month(batch_staged, dim, spec))
        batch = FX.BUILDERS[spec.table](batch_staged, dim)
        return FX.with_partition(upsert(FX.without_partition(previous, spec), batch, spec.key), spec)

    def read_fact(self, spec: FX.FactSpec) -> DataFrame | None:
        stored = self.store.read(spec.table)
        return None if stored is None else FX.without_partition(stored, spec)

    def run(
        self,
        full_refresh: bool = False,
        facts: tuple[FX.FactSpec, ...] = FX.FACTS,
        lookback: dt.timedelta | None = None,
        parallel: bool = True,
        strict: bool = False,
    ) -> dict[str, str]:
        """Dimension first, then each fact.  Returns the action per table.

        With ``strict``, a table whose raw rows hold a value that can't be converted
        in a column it keeps is ``stopped``: its stored version stays as it is, the
        reason is in :attr:`stopped`, and facts are loaded from the dimension stored by
        then.  If there is none, the error is raised.

        The landed tables' columns are checked first (file footers only), and
        a missing column stops the run before anything is written.  The facts
        depend only on the written dimension, so with ``parallel`` their loads
        are submitted from separate threads and Spark runs their jobs
        concurrently; a failure in any load is raised after the others finish,
        and every fact that completed keeps its new version."""
        validate_raw_tables(self.spark, self.raw_location, stop_on_missing=True)
        self.stopped = {}

        def stops(source: str, table: str) -> bool:
            try:
                assert_convertible(self.raw(source), source, table)
            except BadValueError as error:
                self.stopped[table] = error
            return table in self.stopped

        if strict and stops("raw_users", DIMENSION_TABLE):
            dim, actions = self.store.read(DIMENSION_TABLE), {DIMENSION_TABLE: "stopped"}
            if dim is None:
                raise self.stopped[DIMENSION_TABLE]
        else:
            dim, actions = self.build_dimension(), {DIMENSION_TABLE: "rebuilt"}

        def load(spec: FX.FactSpec) -> str:
            if strict and stops(spec.source, spec.table):
                return "stopped"
            return self.load_fact(spec, dim, full_refresh=full_refresh, lookback=lookback)

        if parallel and len(facts) > 1:
            with ThreadPoolExecutor(max_workers=len(facts)) as pool:
                futures = {spec.table: pool.submit(load, spec) for spec in facts}
            for table, future in futures.items():
                actions[table] = future.result()
        else:
            for spec in facts:
                actions[spec.table] = load(spec)
        return actions

    def row_counts(self) -> DataFrame:
        """One row per star table present: table_name, row_count."""
        counts = []
        for name in STAR_TABLES:
            df = self.store.read(name)
            if df is not None:
                counts.append((name, df.count()))
        schema = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
        return self.spark.createDataFrame(counts, schema)

    # -- month backfill ----------------------------------------------------
    def rebuild_month(self, spec: FX.FactSpec, month: str, dim: DataFrame) -> None:
        """Replace one creation month of a stored fact with a fresh first build
        of that month's staged rows; other months keep their rows.

        If the month has no rows any more, there is nothing to swap its partition
        for, and the other months are written as a new version."""
        start = F.lit(f"{month}-01").cast("date")
        staged = self.staged(spec.source)
        in_month = F.trunc(F.col(spec.staged_cursor).cast("date"), "month") == start
        staged = staged.where(in_month)
        if staged.isEmpty():
            rest = self.read_fact(spec).where(
                F.col(spec.cursor).isNull() | (F.trunc(F.col(spec.cursor).cast("date"), "month") != start)
            )
            self.store.write(FX.with_partition(rest, spec), spec.table, [FX.PARTITION_COLUMN])
            return
        fresh = FX.BUILDERS[spec.table](staged, dim)
        self.store.replace_partitions(FX.with_partition(fresh, spec), spec.table, [FX.PARTITION_COLUMN])
