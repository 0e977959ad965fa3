"""Enrichment of transactions with user attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, attributes: Mapping[str, str]) -> DataFrame:
    """Left outer join ``facts`` to ``dim`` on ``fact_key = dim_key`` and add
    the dimension columns named in ``attributes`` (output name -> dimension
    column).  Unknown and NULL references keep their row with NULL
    attributes; a reference present k times in the dimension gives k rows.

    Both sides are plain exchanges, so adaptive execution splits the partitions
    of busy accounts and of NULL references over several tasks."""
    side = dim.select(F.col(dim_key).alias("_dim_key"), *[F.col(src).alias(out) for out, src in attributes.items()])
    return facts.join(side, F.col(fact_key) == F.col("_dim_key"), "left").drop("_dim_key")


#: Copies from which a dimension key counts as busy, and the most rows of such keys.
MANY_COPIES, MOST_COPIES = 50, 500_000


def busy_keys(dim: DataFrame, dim_key: str) -> list[str]:
    """The keys with most copies in ``dim``, at most 1000 and ``MOST_COPIES`` rows in all."""
    copies = dim.where(F.col(dim_key).isNotNull()).groupBy(F.col(dim_key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    found, rows = [], 0
    for r in copies.where(F.col("n") >= MANY_COPIES).orderBy(F.desc("n"), "key").limit(1000).collect():
        if rows + r["n"] <= MOST_COPIES:
            found.append(r["key"])
            rows += r["n"]
    return found


def enrich_in_place(facts: DataFrame, copies: DataFrame, fact_key: str, dim_key: str, attributes: Mapping[str, str]) -> DataFrame:
    """Set the ``attributes`` of rows whose key is in ``copies``, a few dimension rows, and
    repeat such rows for each copy.  The others stay as they are.

    ``copies`` go to every task, so ``facts`` keep their partitions and their order, and
    the repeated rows are neither shuffled nor sorted."""
    side = copies.select(F.col(dim_key).alias("_copy_of"), *[F.col(src).alias(f"_{out}") for out, src in attributes.items()])
    joined = facts.join(F.broadcast(side), F.col(fact_key) == F.col("_copy_of"), "left")
    new = {out: F.when(F.col("_copy_of").isNotNull(), F.col(f"_{out}")).otherwise(F.col(out)) for out in attributes}
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in facts.columns])


def as_of_join(facts: DataFrame, history: DataFrame, key: str, at: str, attributes: Sequence[str]) -> DataFrame:
    """Add the ``attributes`` and ``valid_from`` of the version that was valid at time
    ``at`` to each row of ``facts``.

    ``history`` has one row for each version of a ``key``, which is valid from
    ``valid_from`` until the next one.  Rows older than the first version take the first
    one; rows whose key or time is NULL or whose key has no version keep NULLs.  No row is
    lost or repeated.

    A key's versions are gathered before the join, so it is a plain one whose busy keys
    adaptive execution can split.  To keep the lists short even for a key with millions
    of versions, they hold each day's last version, and the versions of a row's own day
    come from a second list."""
    names = ["valid_from", *attributes]
    versions = history.select(F.col(key).alias("_of"), F.to_date("valid_from").alias("_on"), F.struct(*names).alias("v"))
    days = versions.groupBy("_of", "_on").agg(F.collect_list("v").alias("_today"))
    ends = days.select("_of", F.array_max("_today").alias("last"), F.array_min("_today").alias("first"))
    ends = ends.groupBy("_of").agg(F.collect_list("last").alias("_days"), F.min("first").alias("_first"))
    rows = facts.join(days, (F.col(key) == F.col("_of")) & (F.to_date(at) == F.col("_on")), "left").drop("_of", "_on")
    rows = rows.join(ends, F.col(key) == F.col("_of"), "left")
    today = F.array_max(F.filter("_today", lambda v: v["valid_from"] <= F.col(at)))
    earlier = F.array_max(F.filter("_days", lambda v: v["valid_from"] < F.date_trunc("day", F.col(at)).cast("timestamp_ntz")))
    version = F.when(F.col(at).isNotNull(), F.coalesce(today, earlier, "_first"))
    rows = rows.select(*facts.columns, version.alias("_version"))
    return rows.select(*facts.columns, *[F.col("_version")[name].alias(name) for name in (*attributes, "valid_from")])
