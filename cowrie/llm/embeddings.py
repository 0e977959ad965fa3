"""Near-duplicate embeddings, found with an inverted multi-index.

Both halves of the vectors have a codebook of their own, and the two codebooks
form a grid of cells.  A vector lies in one cell.  Its near-duplicates lie there
or in cells nearby, so it visits the cells in the order of their distance, by a
multi-sequence traversal, up to a limit that reaches the target share of all
pairs with just the least similarity.  Only vectors in visited cells are compared,
exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.llm.tables import read_table
from cowrie.llm.vectors import comparable, unit_rows
from cowrie.operators.graph import component_labels
from cowrie.sources.tables import saved

#: Vectors that the codebooks are fitted on.
SAMPLE_VECTORS = 10_000
#: Vectors in an average cell, and the most centroids of a codebook.
CELL_SIZE, MAX_CENTROIDS = 50, 2048
#: Share of the pairs at the least similarity that the traversal must reach.
TARGET_RECALL = 0.99
#: Vectors of a grid row, and visitors to it, that one task compares.
TILE_SIZE = 8192


def _squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    gaps = (points * points).sum(1)[:, None] - 2 * points @ centroids.T + (centroids * centroids).sum(1)
    return np.maximum(gaps, 0)


def _centroids(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """k-means: ten of Lloyd's steps from random points."""
    centers = points[rng.choice(len(points), count, replace=False)]
    for _ in range(10):
        nearest = _squared(points, centers).argmin(1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, points)
        centers = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers)
    return centers


def nearest_cells(first: np.ndarray, second: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Multi-sequence traversal: cells (i, j) by rising ``first[i] + second[j]``
    up to ``limit``."""
    rows, columns = first.argsort(), second.argsort()
    a, b = first[rows].tolist(), second[columns].tolist()
    ahead = [(a[0] + b[0], 0, 0)]
    while ahead and ahead[0][0] <= limit:
        _, i, j = heapq.heappop(ahead)
        yield int(rows[i]), int(columns[j])
        if j + 1 < len(b):
            heapq.heappush(ahead, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(ahead, (a[i + 1] + b[0], i + 1, 0))


class Grid:
    """The codebooks, and how far beyond its own cell a vector looks."""

    def __init__(self, sample: np.ndarray, centroids: int, min_cosine: float, recall: float = TARGET_RECALL):
        rng = np.random.default_rng(0)
        self.half = sample.shape[1] // 2
        halves = sample[:, : self.half], sample[:, self.half :]
        self.codebooks = [_centroids(h, min(centroids, len(sample)), rng) for h in halves]
        # Partners in a random direction at exactly the least cosine.
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        partners = min_cosine * sample + math.sqrt(1 - min_cosine**2) * aside
        first, second = self.distances(sample)
        row, column = (d.argmin(1) for d in self.distances(partners))
        every = np.arange(len(sample))
        beyond = first[every, row] + second[every, column] - first.min(1) - second.min(1)
        self.slack = float(np.quantile(beyond, recall)) + 1e-9

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _squared(vectors[:, : self.half], self.codebooks[0]), _squared(vectors[:, self.half :], self.codebooks[1])

    def visits(self, vectors: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Whether each vector visits the cell beside it."""
        first, second = self.distances(vectors)
        every = np.arange(len(vectors))
        return first[every, row] + second[every, column] <= first.min(1) + second.min(1) + self.slack


def _placed(classes: DataFrame, grid: Grid) -> DataFrame:
    """Add each vector's cell and, for each grid row, the columns it visits."""

    @F.pandas_udf("row int, col int, visits array<struct<row:int,cols:array<int>>>")
    def place(embeddings: pd.Series) -> pd.DataFrame:
        placed = []
        for start in range(0, len(embeddings), 1024):
            for first, second in zip(*grid.distances(unit_rows(embeddings[start : start + 1024]))):
                visited: dict[int, list[int]] = {}
                for row, column in nearest_cells(first, second, first.min() + second.min() + grid.slack):
                    visited.setdefault(row, []).append(column)
                visits = [{"row": r, "cols": c} for r, c in visited.items()]
                placed.append((int(first.argmin()), int(second.argmin()), visits))
        return pd.DataFrame(placed, columns=["row", "col", "visits"])

    return classes.withColumn("cell", place("embedding")).select("*", "cell.*").drop("cell")


def _compare(grid: Grid, min_cosine: float):
    """Compare the visitors of a tile with the vectors that lie in it."""

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        units, ids, copies = unit_rows(tile["embedding"]), tile["id"].to_numpy(), tile["copies"].to_numpy()
        rows, columns = tile["row"].to_numpy(), tile["col"].to_numpy()
        lies = np.flatnonzero(tile["cols"].isna())
        links, groups = np.zeros(len(tile), np.int64), np.arange(len(tile))
        visitors: dict[int, list[int]] = {}
        for i in np.flatnonzero(tile["cols"].notna()):
            for column in tile["cols"].iat[i]:
                visitors.setdefault(column, []).append(i)
        for column in np.unique(columns[lies]):
            here, coming = lies[columns[lies] == column], np.array(visitors.get(column, []), dtype=np.int64)
            for start in range(0, len(coming), 512):
                some = coming[start : start + 512]
                near = (units[some] @ units[here].T >= min_cosine) & (ids[some][:, None] != ids[here])
                a, b = np.nonzero(near)
                np.add.at(links, some[a], copies[here[b]])
                # A partner that doesn't visit this vector's cell learns of it here.
                unaware = ~grid.visits(units[here[b]], rows[some[a]], columns[some[a]])
                np.add.at(links, here[b][unaware], copies[some[a]][unaware])
                for i in np.unique(a):
                    linked = groups[np.append(here[near[i]], some[i])]
                    if linked.min() != linked.max():
                        groups = np.where(np.isin(groups, linked), linked.min(), groups)
        found = np.flatnonzero((links > 0) | (groups != np.arange(len(tile))))
        return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[groups[found]]})

    return compare


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) with a cosine of at least
    ``min_cosine``, in double precision.

    Returns for each row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable over links) and ``kept``
    (true for the one that stays of each component).

    Equal vectors are compared once and counted as often as they occur.  Rows
    without an id, and vectors that are NULL, zero, of unusual length or hold
    NULL or non-finite components, link with nothing and are kept."""
    usable = comparable(vectors)
    valid = vectors.where(usable).select("vec_id", "embedding")
    classes = valid.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = saved(classes, "distinct-vectors")
    sample = classes.select("embedding", "id").orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).toPandas()
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    if len(sample) == 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    centroids = min(max(int(math.sqrt(classes.count() / CELL_SIZE)), 1), MAX_CENTROIDS)
    grid = Grid(unit_rows(sample["embedding"]), centroids, min_cosine)
    placed = saved(_placed(classes, grid), "placed-vectors")
    visiting = placed.withColumn("visit", F.explode("visits"))
    # One row for each centroid of the first codebook at most.
    load = {r["row"]: r["n"] for r in placed.groupBy("row").agg(F.count(F.lit(1)).alias("n")).collect()}
    guests = {r["row"]: r["n"] for r in visiting.groupBy("visit.row").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = lambda sizes: F.array(*(F.lit(-(-sizes.get(i, 0) // TILE_SIZE) or 1) for i in range(max(guests) + 1)))
    chunk = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    columns = ["id", "copies", "embedding", "row", "col"]
    lying = placed.select(*columns, F.lit(None).cast("array<int>").alias("cols"), F.col("row").alias("tile"))
    lying = lying.withColumn("a", chunk(parts(load)[F.col("tile")])).withColumn("b", every(parts(guests)[F.col("tile")]))
    coming = visiting.select(*columns, F.col("visit.cols").alias("cols"), F.col("visit.row").alias("tile"))
    coming = coming.withColumn("b", chunk(parts(guests)[F.col("tile")])).withColumn("a", every(parts(load)[F.col("tile")]))
    tiles = lying.unionByName(coming).groupBy("tile", "a", "b")
    found = saved(tiles.applyInPandas(_compare(grid, min_cosine), "id long, links long, root long"), "vector-links")
    labels = component_labels(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(counted, "id", "left").join(labels, "id", "left").select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    joined = rows.join(known, "embedding", "left")
    component = F.coalesce("component_id", "vec_id").alias("component_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component,
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def vector_groups(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicates(read_table(spark, location, "embeddings"))
