"""Staging jobs: clean one raw table and publish it as a session view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cowrie.jobs import AS_OF
from cowrie.plans import staging as S
from cowrie.sources.raw import read_source


def _stage(spark: SparkSession, location: str, name: str, as_of: str = AS_OF) -> DataFrame:
    raw = read_source(spark, location, name)
    staged = S.stage_users(raw, as_of) if name == "raw_users" else S.STAGERS[name](raw)
    return S.publish_view(staged, S.VIEW_NAMES[name])


def stage_users(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    """Typed, normalized user accounts (view ``stg_user``); ages on ``as_of``."""
    return _stage(spark, location, "raw_users", as_of)


def stage_lightning(spark: SparkSession, location: str) -> DataFrame:
    """Typed, normalized Lightning payments (view ``stg_lightning_txn``)."""
    return _stage(spark, location, "raw_lightning_txn")


def stage_onchain(spark: SparkSession, location: str) -> DataFrame:
    """Typed, normalized on-chain transfers (view ``stg_onchain_txn``)."""
    return _stage(spark, location, "raw_onchain_txn")


def stage_p2p(spark: SparkSession, location: str) -> DataFrame:
    """Typed, normalized P2P transfers (view ``stg_p2p_transactions``)."""
    return _stage(spark, location, "raw_p2p_transactions")


def stage_vas(spark: SparkSession, location: str) -> DataFrame:
    """Typed, normalized service purchases (view ``stg_vas_transaction``)."""
    return _stage(spark, location, "raw_vas_transactions")
