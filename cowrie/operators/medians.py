"""Exact medians over sliding ranges of days, without gathering a range's values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bins for each doubling of a value.
BINS = 1024


def moving_median(rows: DataFrame, key: str, day: str, value: str, days: int) -> DataFrame:
    """``key``, ``day`` and ``median`` of all ``value`` (doubles above 0) of the day and
    the ``days`` - 1 before it, for every day whose range holds any.  Of an even number,
    the median is the mean of the middle two.

    Values are counted in narrow bins first.  Running counts show which bins hold the
    middle values, and only the distinct values of those are sorted.  However many rows
    a key has, no task gets all its values."""
    bins = F.floor(F.log2(value) * BINS).alias("bin")
    counted = rows.groupBy(key, day, bins, value).agg(F.count(F.lit(1)).alias("n"))
    ranges = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")

    def spread(counts: DataFrame) -> DataFrame:
        """The counts of a day for each range that it belongs to."""
        return counts.select("*", ranges).withColumn(day, F.date_add(day, F.col("later"))).drop("later")

    histogram = spread(counted.groupBy(key, day, "bin").agg(F.sum("n").alias("n"))).groupBy(key, day, "bin").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(key, day)
    below = F.coalesce(F.sum("n").over(whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1

    def holds_middle(before: str) -> F.Column:
        """Whether the ``n`` values after the first ``before`` have a middle one."""
        return (F.col(before) < high) & (F.col(before) + F.col("n") >= low)

    middle = histogram.select("*", below.alias("below"), F.sum("n").over(whole).alias("total")).where(holds_middle("below")).drop("n")
    candidates = spread(counted).join(middle, [key, day, "bin"]).groupBy(key, day, "bin", "below", "total", value).agg(F.sum("n").alias("n"))
    in_bin = Window.partitionBy(key, day, "bin").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = candidates.withColumn("before", F.col("below") + F.sum("n").over(in_bin) - F.col("n")).where(holds_middle("before"))
    # One value is left if both middle places hold it, otherwise two.
    return placed.groupBy(key, day).agg(F.avg(value).alias("median"))
