"""Scans of the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (``documents``, ``labels``, ``pages``,
    ``embeddings``) in the folder ``location``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
