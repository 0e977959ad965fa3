"""SimHash near-duplicate documents, searched with BK-trees.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles, so texts that share most shingles differ in few bits.  Equal
fingerprints are collapsed first.  The distinct ones are dealt to shards by
pigeonhole keys (``cowrie.llm.hamming``): two fingerprints within the radius
always meet in some shard.  Each shard is searched with a BK-tree, whose
children are keyed by their Hamming distance to the parent, so a query follows
only the edges within the radius of its own distance.

A shard's tree lives in the task that owns the shard.  Broadcasting all trees
would need memory that grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cowrie.llm.batches import whole_groups
from cowrie.llm.hamming import block_keys
from cowrie.llm.tables import read_table
from cowrie.operators.graph import component_labels
from cowrie.sources.tables import saved

#: Fingerprints that one shard tree holds at most; larger shards are tiled.
TREE_SIZE = 8192


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space, and A-Z are lower-cased.  A text
    of fewer than ``shingle`` words is one shingle; a NULL text or one without
    words has fingerprint 0.  Shingles are hashed with XXH64, seed 42."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    runs = zip(*(words[i : i + count] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(run, 42) for run in map(b" ".join, runs)), dtype="<u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 65536):
        bits = np.unpackbits(hashes[start : start + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def link_groups(codes: np.ndarray, radius: int) -> np.ndarray:
    """For each code, the position of the first code that it is linked to,
    directly or through others, by distances of at most ``radius`` bits.

    The BK-tree over the codes is grown while it is searched: every node
    compares itself with all queries that reach it at once, and hands each
    child the queries whose distance is within the radius of the child's."""
    groups = np.arange(len(codes))
    pending = [(groups, groups)]
    while pending:
        members, queries = pending.pop()
        node, rest = codes[members[0]], members[1:]
        distance = np.bitwise_count(codes[queries] ^ node).astype(np.int16)
        linked = groups[queries[distance <= radius]]
        if linked.min() != linked.max():
            groups = np.where(np.isin(groups, linked), linked.min(), groups)
        edge = np.bitwise_count(codes[rest] ^ node)
        for key in np.unique(edge):
            reach = queries[np.abs(distance - int(key)) <= radius]
            pending.append((rest[edge == key], reach))
    return groups


def fingerprint_links(distinct: DataFrame, max_distance: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``src``, ``dst`` that connect exactly those distinct fingerprints
    ``fp`` which chains of at most ``max_distance`` differing bits connect.

    A shard yields a spanning forest, never all pairs.  A shard of more than
    ``tree_size`` fingerprints is cut into chunks, and every pair of chunks is
    searched as a tile of its own, so no task holds an unbounded shard."""
    entries = distinct.select("fp", F.explode(block_keys(F.col("fp"), max_distance)).alias("shard"))
    shared = entries.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / F.lit(tree_size)).cast("int")
    tiles = (
        entries.join(shared, "shard")
        .withColumn("chunk", F.pmod(F.xxhash64("fp"), chunks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select("fp", "shard", F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b"))
    )
    keys = ["shard", "a", "b"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, starts in whole_groups(batches, keys):
            codes = frame["fp"].to_numpy()
            first = np.arange(len(codes))
            for start, end in zip(starts, starts[1:]):
                if end - start > 1:
                    first[start:end] = start + link_groups(codes[start:end].view(np.uint64), max_distance)
            moved = np.flatnonzero(first != np.arange(len(first)))
            yield pd.DataFrame({"src": codes[moved], "dst": codes[first[moved]]})

    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(search, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose fingerprints are
    linked by at most ``max_distance`` differing bits.

    Returns one row for each input row: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id``
    reachable over links, the document itself included.

    * NULL and empty texts have fingerprint zero and are linked like others.
    * Rows that share a ``doc_id`` are versions of one document and so belong
      to one group; each row is returned.
    * Rows without a ``doc_id`` get the group of their fingerprint, or NULL if
      nobody else is in it.
    * Other columns are ignored; an empty table gives an empty result."""

    @F.pandas_udf(T.LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    rows = saved(docs.select("doc_id", hashed("text").alias("fp")), "fingerprints")
    classes = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    links = fingerprint_links(classes.select("fp"), max_distance)
    edges = (
        links.join(classes.select(F.col("fp").alias("src"), F.col("first").alias("a")), "src")
        .join(classes.select(F.col("fp").alias("dst"), F.col("first").alias("b")), "dst")
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )
    versions = (
        rows.groupBy("doc_id").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low != high").select("doc_id")
    )
    edges = edges.unionByName(
        rows.join(versions, "doc_id").join(classes, "fp").select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))
    )
    labels = component_labels(edges).select(F.col("id").alias("first"), "component")
    grouped = classes.join(labels, "first", "left").select("fp", F.coalesce("component", "first").alias("component_id"))
    return rows.join(grouped, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group only the one with
    the smallest ``doc_id`` stays, once.  Rows without a ``doc_id`` stay."""
    groups = near_duplicates(docs, shingle, max_distance)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return first_of_each_id(docs.join(dropped, "doc_id", "left_anti")).select(*docs.columns)


def first_of_each_id(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id``; rows without one all stay."""
    order = Window.partitionBy("doc_id").orderBy("doc_id")
    numbered = docs.where("doc_id IS NOT NULL").withColumn("_row_of_id", F.row_number().over(order))
    # Rows without an id would all be numbered by one task.
    return numbered.where("_row_of_id = 1").drop("_row_of_id").unionByName(docs.where("doc_id IS NULL"))


def document_groups(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in ``location``."""
    return near_duplicates(read_table(spark, location, "documents"))
