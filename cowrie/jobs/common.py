"""Shared inputs of the report jobs, all lazy DataFrames over the raw tables.

Reports read staged rows or first-build fact rows computed on the fly; the
plans are narrow projections plus the enrichment join, so Catalyst prunes
every column a report does not use down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.functions.text import trim_spaces
from cowrie.jobs import AS_OF
from cowrie.operators.dedup import DIGEST_HI, DIGEST_LO, with_row_digest
from cowrie.plans import facts as FX
from cowrie.plans import staging as S
from cowrie.plans.dimension import user_dimension
from cowrie.sources.raw import read_source
from cowrie.sources.schemas import LOADER_COLUMN, RAW_COLUMNS, ROW_KEY


def staged(spark: SparkSession, location: str, name: str, as_of: str = AS_OF, extra: tuple[str, ...] = ()) -> DataFrame:
    raw = read_source(spark, location, name)
    if name == "raw_users":
        return S.stage_users(raw, as_of, extra=extra)
    return S.STAGERS[name](raw, extra=extra)


def staged_unique(
    spark: SparkSession, location: str, name: str, columns: tuple[str, ...], as_of: str = AS_OF
) -> DataFrame:
    """Staged ``columns`` after dropping exact repeated raw rows.  The repeat
    test uses a digest of every raw column, while the shuffle carries only the
    named columns, and filters on them are applied before it."""
    raw = with_row_digest(read_source(spark, location, name), RAW_COLUMNS[name] + (LOADER_COLUMN,))
    digest = (DIGEST_HI, DIGEST_LO)
    rows = S.stage_users(raw, as_of, extra=digest) if name == "raw_users" else S.STAGERS[name](raw, extra=digest)
    return rows.select(*columns, *digest).distinct().select(*columns)


def current_rows(
    spark: SparkSession, location: str, name: str, columns: tuple[str, ...], where: Column | None = None
) -> DataFrame:
    """Staged ``columns`` of the transactions of raw table ``name`` as they stand now:
    exact repeated raw rows count once, and of the rows that share an id only those
    landed last remain.  Rows without an id all remain.  ``where`` filters the staged
    rows; which version is the last doesn't depend on it.

    The landing time of each id's last version is found first and then joined, so an id
    with many versions is never sorted in one task."""
    key, digest = ROW_KEY[name], (DIGEST_HI, DIGEST_LO)
    raw = read_source(spark, location, name)
    last = raw.groupBy(trim_spaces(key).alias("_id")).agg(F.max(LOADER_COLUMN).alias("_last")).where("_id IS NOT NULL")
    rows = S.STAGERS[name](with_row_digest(raw, RAW_COLUMNS[name] + (LOADER_COLUMN,)), extra=(*digest, LOADER_COLUMN))
    if where is not None:
        rows = rows.where(where)
    rows = rows.select(F.col(key).alias("_key"), F.col(LOADER_COLUMN).alias("_landed"), *columns, *digest)
    rows = rows.join(last, F.col("_key") == F.col("_id"), "left").where("_id IS NULL OR _landed = _last")
    return rows.select(*columns, *digest).distinct().select(*columns)


def dimension(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    return user_dimension(staged(spark, location, "raw_users", as_of))


def first_build_fact(spark: SparkSession, location: str, spec: FX.FactSpec, where: Column | None = None) -> DataFrame:
    """The rows a first build of ``spec`` writes, computed without writing.

    ``where`` filters the staged rows before the user enrichment (in terms of
    staged columns), so the filter reaches the Parquet scan; the enrichment
    does not change which transactions exist, only how many copies of each."""
    rows = staged(spark, location, spec.source)
    if where is not None:
        rows = rows.where(where)
    return FX.BUILDERS[spec.table](rows, dimension(spark, location))


def month_of(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c.cast("date"), "month")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))
