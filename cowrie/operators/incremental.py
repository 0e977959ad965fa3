"""Incremental loading: high-water mark, cursor filter and keyed upsert.

A fact keeps no load state besides its own rows: the mark is the greatest
creation time it holds.  A run keeps source rows created strictly after the
mark (ties, older rows and NULL cursors are skipped), deletes every fact row
whose key appears in that batch, and inserts the whole batch.  On plain
Parquet "delete then insert" is a pure function from the old version to the
new one, written as a new table version; the old version stays readable if
the write fails.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def mark_value(target: DataFrame, cursor: str) -> dt.datetime | None:
    """The mark evaluated once: one tiny aggregate job whose result is a single
    value, so the batch filter can be pruned against a literal."""
    return target.agg(F.max(cursor).alias("m")).first()["m"]


def mark_literal(df: DataFrame, cursor: str, mark) -> Column:
    """``mark`` as a literal of the cursor's own type.  A mark without a time zone
    must not pass through the session's."""
    if isinstance(df.schema[cursor].dataType, TimestampNTZType):
        return F.lit(str(mark)).cast(TimestampNTZType())
    return F.lit(mark)


def newer_than(df: DataFrame, cursor: str, mark) -> DataFrame:
    """Rows created strictly after ``mark``.  With no mark (an empty target or
    one whose cursors are all NULL) every row with a non-NULL cursor passes."""
    if mark is None:
        return df.where(F.col(cursor).isNotNull())
    return df.where(F.col(cursor) > mark_literal(df, cursor, mark))


def without_keys(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` whose ``key`` doesn't occur in ``keys``.  NULL keys never match,
    so rows with one stay.  This is a plain anti-join, whose large target partitions
    adaptive execution can split."""
    return target.join(keys.select(key), key, "left_anti").select(*target.columns)


def replaced_keys(target: DataFrame, batch: DataFrame, key: str, *places: str) -> DataFrame:
    """The keys of ``target`` that occur in ``batch``, each once, or once for each of the
    ``places`` (columns of ``target``) that hold it."""
    return target.select(key, *places).distinct().join(batch.select(key), key, "left_semi")


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Delete target rows whose key occurs in the batch, then append the batch.

    Batch rows with a NULL key are always inserted; duplicates inside the batch all
    survive."""
    return without_keys(target, batch, key).unionByName(batch.select(*target.columns))
