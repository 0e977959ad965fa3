"""Scans of the raw landing tables and the schema check that guards them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cowrie.sources.schemas import LOADER_COLUMN, RAW_COLUMNS, raw_schema
from cowrie.sources.tables import path_exists


def raw_path(location: str, name: str, spark: SparkSession | None = None) -> str:
    """Where raw table ``name`` lives under ``location``: ``<name>.parquet``
    (a file or a folder of part files), or else a folder named ``<name>``."""
    base = location.rstrip("/")
    preferred = f"{base}/{name}.parquet"
    if spark is not None and not path_exists(spark, preferred) and path_exists(spark, f"{base}/{name}"):
        return f"{base}/{name}"
    return preferred


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one raw table with its declared all-text schema (no inference).

    Columns are pruned and filters pushed into the Parquet reader by Catalyst,
    so callers should select only what they need."""
    if name not in RAW_COLUMNS:
        raise KeyError(f"unknown raw table {name!r}")
    return spark.read.schema(raw_schema(name)).parquet(raw_path(location, name, spark))


def read_sources(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, location, name) for name in RAW_COLUMNS}


class MissingColumnsError(ValueError):
    """A landed raw table lacks columns the staging models read."""


def schema_issues(spark: SparkSession, name: str, landed: StructType) -> DataFrame:
    """Compare a landed table's columns (case-insensitively) with the expected
    text columns.  One row per missing, unexpected or non-text column."""
    expected = {c.lower() for c in RAW_COLUMNS[name]}
    present = {f.name.lower(): f for f in landed.fields}
    rows = []
    for col in RAW_COLUMNS[name]:
        field = present.get(col.lower())
        if field is None:
            rows.append((name, col, "missing"))
        elif not isinstance(field.dataType, StringType):
            rows.append((name, col, "not_text"))
    for lowered, field in present.items():
        if lowered not in expected and lowered != LOADER_COLUMN:
            rows.append((name, field.name, "unexpected"))
    schema = StructType(
        [
            StructField("source_table", StringType()),
            StructField("column_name", StringType()),
            StructField("issue", StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def validate_raw_tables(spark: SparkSession, location: str, stop_on_missing: bool = False) -> DataFrame:
    """Check every landed raw table against its expected columns before
    staging.  Only file footers are read, never the rows.  With
    ``stop_on_missing`` a missing column raises :class:`MissingColumnsError`."""
    frames = []
    for name in RAW_COLUMNS:
        landed = spark.read.parquet(raw_path(location, name, spark)).schema
        issues = schema_issues(spark, name, landed)
        frames.append(issues)
        if stop_on_missing:
            missing = [c for c in RAW_COLUMNS[name] if c.lower() not in {f.name.lower() for f in landed.fields}]
            if missing:
                raise MissingColumnsError(f"{name} lacks columns {missing}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy(F.col("source_table"), F.col("column_name"))
