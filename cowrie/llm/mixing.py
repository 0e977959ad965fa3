"""Mixing a corpus to target shares by iterative proportional fitting.

Documents fall into cells by source, language and topic.  Raking scales the
tokens of the cells until every source, language and topic has its target share
of the total.  A document is then sampled with the probability that its cell's
new weight calls for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.llm.tables import read_table
from cowrie.sources.tables import shared_work_dir

DIMENSIONS = ("source", "lang", "topic")
#: Exponents that flatten the present shares into the target ones: 1 keeps a
#: dimension as it is, 0 makes its values equal.
FLATTENING = {"source": 0.5, "lang": 0.7, "topic": 0.8}
#: Share of the tokens in cells whose documents are wanted more often than once.
CAPPED_SHARE = 0.02
#: Largest relative error of a share, and the rounds to reach it in.
TOLERANCE, ROUNDS = 0.001, 12
#: Most cells that are sent to every executor; more are joined by a shuffle.
BROADCAST_CELLS = 100_000


def topic_of(text: Column) -> Column:
    """A coarse topic by the marks that a text holds."""
    return (
        F.when(text.rlike(r"(?i)\blicen[sc]ed? |copyright"), "legal")
        .when(text.contains(" | "), "tables")
        .when(text.rlike(r"https?://|@[a-z0-9.-]+\.[a-z]"), "contact")
        .otherwise("prose")
    )


def target_shares(cells: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """Target share of each value of a dimension: its present share of the
    ``tokens`` to the power ``exponent``, scaled to a sum of 1."""
    present = cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), F.lit(exponent)).alias("target"))
    total = present.agg(F.sum("target")).first()[0] or 1.0
    return present.withColumn("target", F.col("target") / F.lit(total))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, rounds: int = ROUNDS) -> DataFrame:
    """Add ``weight`` to cells (dimensions, ``tokens``): shares of the total whose
    sums over each dimension are that dimension's ``target`` shares.

    Stops when all sums are within ``tolerance`` of their targets.  Targets that
    contradict each other, as some cells are empty, can't all be met; after
    ``rounds`` the weights then meet the last dimension's and are close to the
    others'."""
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(rounds):
        error = F.lit(0.0)
        for dimension, target in targets.items():
            sums = cells.groupBy(dimension).agg(F.sum("weight").alias("sum")).join(target, dimension)
            factor = sums.select(dimension, (F.col("target") / F.col("sum")).alias("factor"))
            cells = cells.join(factor, dimension).withColumn("weight", F.col("weight") * F.col("factor"))
            error = F.greatest(error, F.abs(F.col("factor") - 1))
            cells = cells.withColumn("error", error).drop("factor")
            error = F.col("error")
        cells = cells.checkpoint()
        if (cells.agg(F.max("error")).first()[0] or 0.0) <= tolerance:
            break
        cells = cells.drop("error")
    return cells.drop("error")


def _with_cells(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``cell``, the document's dimensions, and ``_draw``, its place in [0, 1)."""
    known = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("unknown")).alias(name)
    topic = F.coalesce(topic_of(F.col("text")), F.lit("prose")).alias("topic")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    return docs.withColumns({"cell": F.struct(known("source"), known("lang"), topic), "_draw": draw})


def cell_chances(cells: DataFrame, flattening: dict[str, float]) -> DataFrame:
    """The ``probability`` with which documents of each cell are sampled.

    It is as high as it can be while 98 % of the tokens lie in cells whose share is
    met exactly; the cells beyond keep all their documents."""
    weighted = rake(cells, {d: target_shares(cells, d, flattening[d]).checkpoint() for d in DIMENSIONS})
    weighted = weighted.withColumn("ratio", F.col("weight") / F.col("tokens"))
    # The highest ratio that gets probability 1, as a quantile weighted by tokens.
    full = weighted.agg(F.percentile("ratio", F.lit(1 - CAPPED_SHARE), F.col("tokens"))).first()[0] or 1.0
    probability = F.least(F.lit(1.0), F.col("ratio") / F.lit(full)).alias("probability")
    return weighted.select(F.struct(*DIMENSIONS).alias("cell"), probability).checkpoint()


def sampling_plan(docs: DataFrame, flattening: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """Add to documents (``doc_id``, ``text``, ``source``, ``lang``) their ``cell``,
    the ``probability`` to be sampled, and whether they are ``sampled``.

    The decision follows from a hash of id and text, so it is the same in every
    run, and repeated rows share it.  NULL in a dimension counts as a value of its
    own.  Texts without words have no weight and get the probability of their
    cell, or 0 if the whole cell has no words.  Added columns replace others of
    the same name."""
    placed = _with_cells(docs, seed)
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    cells = placed.groupBy("cell").agg(F.sum(words).alias("tokens")).where("tokens > 0").select("cell.*", "tokens")
    shared_work_dir(docs.sparkSession)
    chances = cell_chances(cells.checkpoint(), flattening or FLATTENING)
    if chances.count() <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    planned = placed.drop("probability", "sampled").join(chances, "cell", "left")
    planned = planned.withColumn("probability", F.coalesce("probability", F.lit(0.0)))
    return planned.withColumn("sampled", F.col("_draw") < F.col("probability")).drop("_draw")


def sample(docs: DataFrame, flattening: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """The sampled documents, with their own columns, whatever their names."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("doc"))
    return sampling_plan(rows, flattening, seed).where("sampled").select("doc.*")


def document_mix(spark: SparkSession, location: str) -> DataFrame:
    """The sampling decision for every row of ``documents``."""
    planned = sampling_plan(read_table(spark, location, "documents"))
    return planned.select("doc_id", "cell.*", "probability", "sampled")
