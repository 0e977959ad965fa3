"""Which embeddings can be compared, and their exact cosine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vectors: DataFrame) -> Column:
    """True for rows (``vec_id``, ``embedding``) that have an id and a vector that
    isn't zero, has only finite components, and is as long as most others."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    sizes = vectors.where(usable).groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    return F.coalesce(usable & (F.size("embedding") == (common["size"] if common else 0)), F.lit(False))


def unit_rows(embeddings) -> np.ndarray:
    """A matrix of the vectors in double precision, scaled to length 1."""
    rows = np.stack(list(embeddings)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
