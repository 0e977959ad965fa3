"""Reproducible shuffling of a table into shards without a sort.

A keyed Feistel permutation gives every global row number a new place.  From the
place follow the shard and the slot in it, so any row can be found, and any slot
traced back to its row, without reading the table.  The permutation acts on a grid
that is slightly larger than the table; a place beyond the last row is permuted
again until it falls inside (cycle walking).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property
from math import isqrt

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cowrie.llm.tables import read_table

#: Rounds of the permutation; each changes both halves of a number.
ROUNDS = 4
#: Files up to which their first row numbers are sent to every executor.
BROADCAST_FILES = 100_000


def _hash(value: int, key: int) -> int:
    """Spark's ``xxhash64(value, key)`` of two longs, as a signed number."""
    digest = 42
    for part in (value, key):
        digest = xxhash.xxh64_intdigest(part.to_bytes(8, "little", signed=True), digest)
    return digest - (1 << 64 if digest >> 63 else 0)


@dataclass(frozen=True)
class Shuffle:
    """A permutation of the row numbers from 0 to ``rows - 1`` that ``seed`` picks.

    Numbers are read as places (a, b) of a grid whose sides ``a_size`` and ``b_size``
    are close to the root of ``rows``, so fewer than ``a_size`` places lie beyond the
    last row."""

    rows: int
    seed: int = 0
    a_size: int = field(init=False)
    b_size: int = field(init=False)

    def __post_init__(self):
        side = isqrt(max(self.rows, 1) - 1) + 1
        object.__setattr__(self, "a_size", side)
        object.__setattr__(self, "b_size", max(-(-self.rows // side), 1))

    @cached_property
    def keys(self) -> list[int]:
        return [_hash(self.seed, i) for i in range(ROUNDS)]

    # -- single rows ---------------------------------------------------------
    def permuted(self, number: int) -> int:
        """Where one pass of the permutation puts a place of the grid."""
        b, a = divmod(number, self.a_size)
        for key in self.keys:
            a = (a + _hash(b, key)) % self.a_size
            b = (b + _hash(a, key)) % self.b_size
        return a + b * self.a_size

    def place(self, row: int) -> int:
        """The new place of a row number."""
        while (row := self.permuted(row)) >= self.rows:
            pass
        return row

    def row(self, place: int) -> int:
        """The row number that has this place: the inverse of :meth:`place`."""
        while True:
            b, a = divmod(place, self.a_size)
            for key in reversed(self.keys):
                b = (b - _hash(a, key)) % self.b_size
                a = (a - _hash(b, key)) % self.a_size
            place = a + b * self.a_size
            if place < self.rows:
                return place

    @cached_property
    def longest_walk(self) -> int:
        """How often a place beyond the last row is permuted at most until it is
        inside.  There are fewer such places than the root of ``rows``.  Those that
        only lead to each other are never reached from a row."""
        longest = 0
        for start in range(self.rows, self.a_size * self.b_size):
            steps, at = 1, self.permuted(start)
            while at >= self.rows and at != start:
                steps, at = steps + 1, self.permuted(at)
            longest = max(longest, steps if at < self.rows else 0)
        return longest

    # -- whole columns -------------------------------------------------------
    def _permuted(self, number: Column) -> Column:
        a_size, b_size = F.lit(self.a_size).cast("long"), F.lit(self.b_size).cast("long")
        halves = F.struct((number % a_size).alias("a"), F.call_function("div", number, a_size).alias("b"))

        def mix(at: Column, key: Column) -> Column:
            a = (at["a"] + F.pmod(F.xxhash64(at["b"], key), a_size)) % a_size
            return F.struct(a.alias("a"), ((at["b"] + F.pmod(F.xxhash64(a, key), b_size)) % b_size).alias("b"))

        keys = F.array(*(F.lit(key).cast("long") for key in self.keys))
        return F.aggregate(keys, halves, mix, lambda at: at["a"] + at["b"] * a_size)

    def places(self, row: Column) -> Column:
        """:meth:`place` for a column of row numbers."""
        walk = F.array_repeat(F.lit(0), self.longest_walk)
        inside = lambda at, _: F.when(at < self.rows, at).otherwise(self._permuted(at))
        return F.aggregate(walk, self._permuted(row), inside)


def numbered_rows(table: DataFrame) -> tuple[DataFrame, int]:
    """The rows of a Parquet table as ``doc``, a struct of its columns, with their
    global ``row_number``, and the number of rows.

    Rows count from 0 in the order of the table's files by path, then of the rows in
    each file.  Only file footers are read to find where each file begins."""
    meta = table.metadataColumn("_metadata")
    sizes = table.select(meta["file_path"].alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    # One row for each file, which Spark's driver lists anyway.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("file").alias("of"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    files, rows = sizes.agg(F.count(F.lit(1)), F.sum("rows")).first()
    placed = table.select(F.struct("*").alias("doc"), meta["file_path"].alias("file"), meta["row_index"].alias("index"))
    starts = F.broadcast(starts) if files <= BROADCAST_FILES else starts
    numbered = placed.join(starts, F.col("file") == F.col("of")).select("doc", (F.col("start") + F.col("index")).alias("row_number"))
    return numbered, rows or 0


def shuffled_shards(table: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row of ``table``, as read from Parquet files, with its ``shard`` (0 to
    ``shards - 1``) and its ``slot`` there, counted from 0 without gaps.

    Shards differ by one row at most.  The same files, number of shards and seed give
    the same places, whatever the cluster; :class:`Shuffle` computes them for single
    rows: ``shard, slot = place % shards, place // shards``.  Contents don't matter:
    NULLs, empty texts, repeated rows and equal ids each take a slot of their own.
    Existing columns ``shard`` and ``slot`` are replaced; an empty table stays empty."""
    numbered, rows = numbered_rows(table)
    place = Shuffle(rows, seed).places(F.col("row_number"))
    others = [F.col("doc")[name].alias(name) for name in table.columns if name.lower() not in ("shard", "slot")]
    placed = numbered.select("doc", place.alias("place"))
    shard, slot = (F.col("place") % shards).cast("int"), F.call_function("div", "place", F.lit(shards))
    return placed.select(*others, shard.alias("shard"), slot.cast("long").alias("slot"))


def write_shards(placed: DataFrame, path: str, tasks: int | None = None) -> None:
    """Write placed rows to folders ``shard=0``, ``shard=1``, ... of ``path``, whose files
    hold the slots in order.  Large shards are split over several tasks."""
    by_place = ("shard", "slot")
    dealt = placed.repartitionByRange(tasks, *by_place) if tasks else placed.repartitionByRange(*by_place)
    dealt.sortWithinPartitions(*by_place).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, location: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every row of ``documents``, with the size of its text in bytes
    plus 1 and the text's CRC-32, by which loaders check what they read.  A NULL text
    has no bytes.  ``law`` names what is equal between shards: their number of rows.
    Another number of shards moves most rows, so ``grown_shard`` is NULL."""
    placed = shuffled_shards(read_table(spark, location, "documents").select("doc_id", "text"), shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
