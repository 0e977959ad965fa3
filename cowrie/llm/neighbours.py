"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs of their coordinates after rotations
that are learned to lose little (iterative quantization).  Codes are cut into
substrings with a table each.  Two codes within a Hamming radius agree, up to
their share of the radius, in some substring, so probing the tables that far
retrieves every code within the radius.  The retrieved vectors are ranked by
their exact cosine.

Vectors and queries are dealt to tiles of bounded size, and each task indexes
the vectors of its tile.  A shuffle by substring would multiply the rows: the
neighbours of weakly clustered vectors differ in so many bits that most buckets
must be probed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cowrie.llm.tables import read_table
from cowrie.llm.vectors import comparable, unit_rows
from cowrie.sources.tables import saved

#: Vectors that rotations and radius are fitted on, and queries among them.
SAMPLE_VECTORS, SAMPLE_QUERIES = 8192, 512
#: Learned rotations; each gives a code as many bits as vectors have dimensions.
ROTATIONS = 4
#: Share of the true neighbours that must lie within the radius.
TARGET_RECALL = 0.985
#: Vectors and queries of one tile.
TILE_VECTORS, TILE_QUERIES = 8192, 2048

BIT_COUNTS = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def _rotation(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Iterative quantization: a rotation that brings the vectors close to the
    corners of a cube."""
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(20):
        left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
        rotation = left @ right
    return rotation


def _best(ids: np.ndarray, units: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and cosines of the ``k`` nearest vectors, ties to smaller ids."""
    cosine = (units * query).sum(axis=1)
    if len(cosine) > k:
        enough = np.flatnonzero(cosine >= np.partition(cosine, -k)[-k])
    else:
        enough = np.arange(len(cosine))
    order = enough[np.lexsort((ids[enough], -cosine[enough]))][:k]
    return order, cosine[order]


class BinaryIndex:
    """Rotations and the Hamming radius that reaches the target recall."""

    def __init__(self, sample: np.ndarray, k: int, recall: float = TARGET_RECALL):
        rng = np.random.default_rng(0)
        self.k, self.mean = k, sample.mean(0)
        self.rotations = np.hstack([_rotation(sample - self.mean, rng) for _ in range(ROTATIONS)])
        codes, ids, gaps = self.codes(sample), np.arange(len(sample)), [0]
        for i in range(min(SAMPLE_QUERIES, len(sample))):
            others = ids != i
            nearest = ids[others][_best(ids[others], sample[others], sample[i], k)[0]]
            gaps += np.bitwise_count(codes[nearest] ^ codes[i]).sum(1).tolist()
        self.radius = int(np.quantile(gaps, recall, method="higher"))

    def codes(self, units: np.ndarray) -> np.ndarray:
        return np.packbits((units - self.mean) @ self.rotations > 0, axis=1)

    def retrieve(self, codes: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Positions of all codes within the radius of a query's code, or of the
        ``k + 1`` closest if fewer are.  The query's own code is one of them."""
        share = self.radius // codes.shape[1]
        probed = np.zeros(len(codes), dtype=bool)
        for substring, value in zip(codes.T, query):
            probed |= (BIT_COUNTS[value] <= share)[substring]
            if probed.all():
                break
        retrieved = np.flatnonzero(probed)
        gaps = np.bitwise_count(codes[retrieved] ^ query).sum(1, dtype=np.int64)
        within = retrieved[gaps <= self.radius]
        if len(within) > self.k:
            return within
        return np.argsort(np.bitwise_count(codes ^ query).sum(1, dtype=np.int64), kind="stable")[: self.k + 1]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors, by cosine in double precision, to each vector
    (``vec_id``, ``embedding``) that ``is_query`` marks, itself excluded.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the
    smaller id; fewer rows if there are fewer others.  Rows without an id, and
    vectors that are NULL, zero, of unusual length or hold NULL or non-finite
    components, take no part.  Of rows that share an id, one takes part."""
    usable = vectors.where(comparable(vectors)).select("vec_id", "embedding", is_query.alias("asks"))
    usable = saved(usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asks").alias("asks")), "vectors")
    sample = usable.select("embedding", "vec_id").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).toPandas()
    schema = "query_id long, vec_id long, score double"
    if len(sample) < 2:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = BinaryIndex(unit_rows(sample["embedding"]), k)
    size = usable.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    across, down = -(-size["rows"] // TILE_VECTORS), max(-(-size["queries"] // TILE_QUERIES), 1)
    chunk = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    stored = usable.select("vec_id", "embedding", F.lit(False).alias("asks"), chunk(across).alias("a"), every(down).alias("b"))
    asking = usable.where("asks").select("vec_id", "embedding", "asks", chunk(down).alias("b"), every(across).alias("a"))

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        asks, ids, units = tile["asks"].to_numpy(dtype=bool), tile["vec_id"].to_numpy(), unit_rows(tile["embedding"])
        held, held_ids = units[~asks], ids[~asks]
        codes, found = index.codes(held), []
        for query, code, own in zip(units[asks], index.codes(units[asks]), ids[asks]):
            near = index.retrieve(codes, code)
            near = near[held_ids[near] != own]
            order, score = _best(held_ids[near], held[near], query, k)
            found.append(pd.DataFrame({"query_id": own, "vec_id": held_ids[near[order]], "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = stored.unionByName(asking).groupBy("a", "b").applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every fiftieth id."""
    return nearest(read_table(spark, location, "embeddings"), F.col("vec_id") % 50 == 0)
