"""User dimension variants: keep-latest and slowly changing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cowrie.jobs import AS_OF
from cowrie.jobs.common import staged
from cowrie.plans.dimension import latest_user_dimension, user_history
from cowrie.sources.schemas import LOADER_COLUMN
from cowrie.sources.tables import TableStore, new_run_dir


def _store(spark: SparkSession, warehouse: str | None, label: str) -> TableStore:
    return TableStore(spark, warehouse or new_run_dir(spark, label))


def dedup_latest_user(spark: SparkSession, location: str, warehouse: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """One row per user id, the most recently updated export (then the last
    landed), written as table ``dim_user_latest``."""
    users = staged(spark, location, "raw_users", as_of=as_of, extra=(LOADER_COLUMN,))
    store = _store(spark, warehouse, "latest")
    store.write(latest_user_dimension(users), "dim_user_latest")
    return store.read("dim_user_latest")


def user_history_scd2(spark: SparkSession, location: str, warehouse: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Each user's successive attribute versions with validity intervals,
    written as table ``dim_user_history``.  The history is a function of the
    landed exports only, so a rerun on unchanged input writes the same rows."""
    users = staged(spark, location, "raw_users", as_of=as_of, extra=(LOADER_COLUMN,))
    store = _store(spark, warehouse, "history")
    store.write(user_history(users), "dim_user_history")
    return store.read("dim_user_history")
