"""Whitening of embeddings from an exact covariance.

Components of the vectors are rounded to whole steps, so every sum of products is a
whole number and comes out the same on any cluster.  The products themselves are
counted, not multiplied: the bits of each dimension are sliced into planes, packed
across rows into machine words, and two planes' AND has as many bits set as rows in
which both are.  Weighted by their places, these counts are the cross-products.  Their
covariance is centred in whole numbers before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.llm.tables import read_table
from cowrie.sources.tables import saved

#: Steps that a component of 1.0 is cut into, and what is added to each.
STEPS, OFFSET = 64, 1_000_000
#: Largest size, in steps, of a component; larger ones count as this.
LARGEST = 2.0**53
#: Principal directions that vectors are projected on.
COMPONENTS = 16
#: Rows whose bits are counted at once.
BLOCK_ROWS = 1 << 16


def whole_steps(embedding: str) -> Column:
    """The vector as whole numbers of steps, or NULL if it is NULL or has a component
    that is NULL, infinite or not a number."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    bounded = lambda c: F.greatest(F.least(c.cast("double") * STEPS, F.lit(LARGEST)), F.lit(-LARGEST))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(bounded(c)) + OFFSET))


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers, exactly, as Python integers."""
    low = x.min(axis=0)
    raised = (x - low).astype(np.uint64)
    bits, dims = int(raised.max()).bit_length(), x.shape[1]
    planes = np.zeros((bits * dims, -(-len(x) // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits((raised >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=0).T
        planes[bit * dims : (bit + 1) * dims, : packed.shape[1]] = packed
    words = planes.view(np.uint64)
    total = np.zeros((dims, dims), object)
    for bit in range(bits):
        for i in range(dims):
            # Planes of this bit and the lower ones; the others follow by symmetry.
            common = np.bitwise_count(words[: (bit + 1) * dims] & words[bit * dims + i]).sum(axis=1, dtype=np.int64)
            for other, count in enumerate(common.reshape(bit + 1, dims).astype(object)):
                total[i] += count << (bit + other)
                if other < bit:
                    total[:, i] += count << (bit + other)
    # (r + low) (s + low) summed over the rows, r and s being raised components.
    low, sums = low.astype(object), raised.astype(object).sum(axis=0)
    return total + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def _rows_by_length(batch: pa.RecordBatch, column: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a batch as one matrix for each length, with their positions."""
    lists = batch.column(column)
    sizes, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    starts = sizes.cumsum() - sizes
    for size in np.unique(sizes):
        chosen = np.flatnonzero(sizes == size)
        yield chosen, values[starts[chosen][:, None] + np.arange(size)]


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cross-products of a partition's vectors ``x``, each with a 1 added at its end, so
    that sums and the number of rows are among them."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            for chosen, x in _rows_by_length(batch.slice(start, BLOCK_ROWS), "x"):
                products = cross_products(np.column_stack([x, np.ones(len(x), np.int64)]))
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + products
    for size, total in totals.items():
        i, j = np.triu_indices(size + 1)
        products = pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size)), pa.array(i), pa.array(j), products], ["size", "i", "j", "total"])


@dataclass
class Whitener:
    """Principal directions of the vectors of one length."""

    rows: int
    sums: list[int]
    directions: np.ndarray  # one column for each component, a unit vector
    variances: np.ndarray  # of the components, falling
    explained: np.ndarray  # their shares of the total variance

    @classmethod
    def fit(cls, products: np.ndarray, components: int) -> Whitener:
        """From the cross-products of vectors that end with a 1."""
        rows, sums = products[-1, -1], products[-1, :-1]
        centred = rows * products[:-1, :-1] - np.outer(sums, sums)
        covariance = np.array([[value / rows**2 for value in row] for row in centred], float)
        variances, directions = np.linalg.eigh(covariance)
        variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
        trace = sum(centred.diagonal()) / rows**2
        # What is left of a direction without variance is the eigensolver's rounding.
        variances = np.where(variances > len(covariance) * 1e-15 * trace, variances, 0)
        return cls(rows, list(sums), directions, variances, variances / trace if trace else variances)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``rows * x - sums``, taken from close to the mean so that it fits 64 bits."""
        near = np.array([(2 * s + self.rows) // (2 * self.rows) for s in self.sums], np.int64)
        rest = np.array([s - self.rows * int(m) for s, m in zip(self.sums, near)], np.int64)
        return self.rows * (x - near) - rest

    def whitened(self, x: np.ndarray) -> np.ndarray:
        scale = np.divide(1, np.sqrt(self.variances), out=np.zeros_like(self.variances), where=self.variances > 0)
        return self.centred(x) / self.rows @ self.directions * scale

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Squared distance from the mean, times the square of ``rows``; NULL beyond 64 bits."""
        centred = self.centred(x)
        too_large = np.square(centred.astype(float)).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
        return pa.array(np.square(centred).sum(axis=1), mask=too_large)


def learn(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitener]:
    """A whitener for each length of the vectors ``x`` (whole numbers)."""
    partial = distinct.select("x").mapInArrow(_scatter, "size long, i long, j long, total decimal(38,0)")
    # Their number follows from the length of the vectors alone.
    entries = partial.groupBy("size", "i", "j").agg(F.sum("total").alias("total")).collect()
    products = {size: np.zeros((size + 1, size + 1), object) for size in {e["size"] for e in entries}}
    for e in entries:
        products[e["size"]][e["i"], e["j"]] = products[e["size"]][e["j"], e["i"]] = int(e["total"])
    return {size: Whitener.fit(total, components) for size, total in products.items() if size}


def identity_errors(distinct: DataFrame, whiteners: dict[int, Whitener]) -> dict[int, float]:
    """For each length, how far the covariance of the whitened vectors is from the
    identity: the largest difference of an entry.  Components without variance don't count."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in _rows_by_length(batch, "x"):
                if x.shape[1]:
                    white = np.column_stack([whiteners[x.shape[1]].whitened(x), np.ones(len(x))])
                    i, j = np.triu_indices(white.shape[1])
                    yield pa.RecordBatch.from_pydict({"size": np.full(len(i), x.shape[1]), "i": i, "j": j, "total": (white.T @ white)[i, j]})

    totals = distinct.select("x").mapInArrow(moments, "size long, i long, j long, total double")
    found = {size: np.zeros((len(w.variances) + 1,) * 2) for size, w in whiteners.items()}
    for e in totals.groupBy("size", "i", "j").agg(F.sum("total").alias("total")).collect():
        found[e["size"]][e["i"], e["j"]] = e["total"]
    errors = {}
    for size, total in found.items():
        means = total[:-1, -1] / total[-1, -1]
        covariance = total[:-1, :-1] / total[-1, -1] - np.triu(np.outer(means, means))
        errors[size] = float(np.abs(covariance - np.diag(whiteners[size].variances > 0)).max())
    return errors


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors (``vec_id``, ``embedding``) on their principal directions, scaled
    so that the components are uncorrelated and have variance 1.

    Returns one row for each vector and ``component`` (from 1, by falling variance):
    ``vec_id``, ``n`` (distinct vectors that the directions are fitted on),
    ``deviation`` (see :meth:`Whitener.deviation`), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (see
    :func:`identity_errors`).

    Vectors that are NULL, empty or hold NULL or non-finite components are left out.
    Each distinct vector counts once in the fit, however often it occurs, and every row
    is returned.  Vectors of another length are whitened among themselves.  Short
    vectors have as many components as dimensions; a component without variance is 0."""
    steps = vectors.select("vec_id", whole_steps("embedding").alias("x")).where(F.size("x") > 0)
    distinct = saved(steps.select("x").distinct(), "distinct-steps")
    whiteners = learn(distinct, components)
    errors = identity_errors(distinct, whiteners)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chosen, x in _rows_by_length(batch, "x"):
                if not len(chosen):
                    continue
                model = whiteners[x.shape[1]]
                count = len(model.variances)
                repeated = pa.array(np.repeat(np.arange(len(x)), count))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(chosen)).take(repeated),
                    "component": pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                    "n": np.full(len(repeated), model.rows),
                    "deviation": model.deviation(x).take(repeated),
                    "whitened": model.whitened(x).ravel(),
                    "explained": np.tile(model.explained, len(x)),
                    "identity_error": np.full(len(repeated), errors[x.shape[1]]),
                })

    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    return steps.mapInArrow(project, f"vec_id {vec_id}, {columns}")


def whitened_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ``embeddings`` table, whitened."""
    return whiten(read_table(spark, location, "embeddings"))
