"""Bounded training samples and the folds that keep test rows out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Texts of more characters count as long, and come last in a sample or not at all.
LONG_CHARS = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``.  Rows
    without an id are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def hash_place(doc_id: str) -> Column:
    """A place in [0, 1) that follows from the id."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 11) / F.lit(float(1 << 53))


def shorter_first(rows: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` of ``rows`` (``doc_id``, ``text``) for each value of ``label``.

    Texts of over ``LONG_CHARS`` characters come last, and only until the sample has
    ``size`` times as many.  A class of long texts alone thus still has whole texts to
    learn from.  ``rows`` should be few, as each class is put in order by one task."""
    order = Window.partitionBy(label).orderBy(F.length("text") > LONG_CHARS, hash_place("doc_id"), "doc_id", F.xxhash64("text"))
    so_far = F.sum(F.length("text").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = rows.withColumns({"_place": F.row_number().over(order), "_before": so_far - F.length("text")})
    return ranked.where((F.col("_place") <= size) & (F.col("_before") < size * LONG_CHARS)).select(*rows.columns)


def per_class(rows: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` rows (``doc_id``, ``text``) for each value of ``label``, chosen by
    a hash of the id, so the same rows give the same sample.

    Each class is counted first.  Only the share of its rows that holds about twice
    ``size`` of them is then put in order, so no task's load grows with the table.  Classes
    of up to that many rows are taken whole."""
    usable = rows.where(F.col("text").isNotNull() & F.col(label).isNotNull())
    shares = usable.groupBy(label).agg((F.lit(2.0 * size) / F.count(F.lit(1))).alias("_share"))
    # One row for each class, of which the sample holds whole texts anyway.
    drawn = usable.join(F.broadcast(shares), label).where(hash_place("doc_id") < F.col("_share"))
    return shorter_first(drawn.select(*rows.columns), label, size)
