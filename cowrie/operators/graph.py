"""Iterative graph operators on edge DataFrames.

Both operators run a driver loop of distributed rounds.  Each round is a few
joins and partially aggregated group-bys; after every round the working set
is checkpointed to the shared work directory, which cuts the lineage (so a
lost executor recomputes at most one round) and keeps plans small.  The
driver only learns whether a round changed anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowrie.sources.tables import shared_work_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every vertex has at most one edge to a smaller vertex and
    that vertex has none of its own: the fixed point of the rounds."""
    ends = edges.select(F.col("src").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    roles = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node links each larger neighbour to the smallest node of its
    # closed neighbourhood.  The minima are materialized first: the join then
    # has a plain exchange on both sides, so adaptive execution can split the
    # edges of a hub over several tasks.
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = _checkpoint(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(mins, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to the smallest of
    # them.  Edges are stored as (larger, smaller).
    mins = _checkpoint(edges.groupBy("src").agg(F.min("dst").alias("m")))
    linked = edges.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = mins.select("src", F.col("m").alias("dst"))
    out = linked.unionByName(own).where(F.col("src") != F.col("dst"))
    return out.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """Label vertices with the smallest vertex of their connected component.

    ``edges`` has ``src`` and ``dst`` of one orderable type (undirected;
    self-loops, repeats and NULL ends are ignored or allowed).  Returns ``id``
    and ``component`` for every vertex except the smallest of each component,
    which labels itself.  Uses the alternating large-star / small-star rounds
    of Kiveris et al. (2014), which converge in O(log^2 n) rounds."""
    e = _checkpoint(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )
    while not _is_star_forest(e):
        e = _checkpoint(_large_star(e))
        e = _checkpoint(_small_star(e))
    return e.select(F.col("src").alias("id"), F.col("dst").alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected
    component and give the component size.

    ``vertices`` has one column ``id``; ``edges`` has ``src`` and ``dst``
    (undirected; self-loops and repeats are allowed).  Returns ``id``,
    ``component``, ``size``."""
    labelled = _checkpoint(
        vertices.select("id")
        .distinct()
        .join(component_labels(edges), "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
    sizes = _checkpoint(labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return labelled.join(sizes, "component").select("id", "component", "size")


def bfs_depth(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Hop distance of every vertex from the roots, following ``edges`` from
    ``parent`` to ``child``; roots are vertices with no parent.  Vertices that
    no root reaches (every path loops) get NULL.  Returns ``id``, ``depth``.

    Level k+1 is the set of unassigned children of level k, found with one
    join per round; rounds stop when a level is empty."""
    ids = vertices.select("id").distinct()
    has_parent = edges.select(F.col("child").alias("id")).distinct()
    frontier = _checkpoint(ids.join(has_parent, "id", "left_anti").withColumn("depth", F.lit(0)))
    assigned = frontier
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        children = (
            edges.join(frontier.select(F.col("id").alias("parent")), "parent")
            .select(F.col("child").alias("id"))
            .distinct()
            .join(assigned.select("id"), "id", "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        frontier = _checkpoint(children)
        assigned = _checkpoint(assigned.unionByName(frontier))
    return ids.join(assigned, "id", "left").select("id", F.col("depth").cast("int").alias("depth"))
