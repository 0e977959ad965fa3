"""Column tests on built models: uniqueness and presence.

Each test returns its violations as a DataFrame; an empty result (or a zero
count) means the test passes.  Counting is a partially aggregated group-by,
so a value repeated across a third of all rows is counted map-side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataTestFailure(AssertionError):
    """Raised when a failed test was asked to stop the run."""


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` that occurs more than once, with its
    count (``n_rows``)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """The rows where ``column`` is NULL (empty strings are not NULL)."""
    return df.where(F.col(column).isNull())


def null_count(df: DataFrame, column: str) -> DataFrame:
    """One row: ``null_rows`` and ``passed``."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("null_rows")).withColumn(
        "passed", F.col("null_rows") == 0
    )


def unique_test(model_name: str, df: DataFrame, column: str) -> DataFrame:
    return duplicate_values(df, column).select(
        F.lit(model_name).alias("model_name"), F.lit(column).alias("column_name"), "value", "n_rows"
    )


def not_null_test(model_name: str, df: DataFrame, column: str) -> DataFrame:
    return null_count(df, column).select(
        F.lit(model_name).alias("model_name"), F.lit(column).alias("column_name"), "null_rows", "passed"
    )


def assert_passed(results: DataFrame) -> DataFrame:
    """Stop the run when any not-null result failed."""
    failed = results.where(~F.col("passed")).select("model_name", "column_name").collect()
    if failed:
        names = ", ".join(f"{r.model_name}.{r.column_name}" for r in failed)
        raise DataTestFailure(f"not_null failed on {names}")
    return results
