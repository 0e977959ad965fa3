"""Row digests and duplicate handling.

Dropping exact repeated rows with ``dropDuplicates()`` over every column
shuffles whole rows, large free-text payloads included.  Instead each raw row
gets a 128-bit digest (two independent 64-bit xxHash values over a NULL-safe
encoding of every column), and duplicates are dropped on the digest.  The
shuffle then carries only the columns the consumer needs plus 16 bytes, and
the aggregation is partial, so a group of identical copies, however large,
collapses before it leaves the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_HI = "_row_digest_hi"
DIGEST_LO = "_row_digest_lo"


def _null_safe(c: Column) -> Column:
    # A present value is prefixed with \x01 and NULL becomes '', so NULL in
    # one column can never shift into its neighbour's position.
    return F.coalesce(F.concat(F.lit("\x01"), c.cast("string")), F.lit(""))


def with_row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add the two digest columns computed over ``columns`` (default: all)."""
    cols = [_null_safe(F.col(c)) for c in (columns or df.columns)]
    return df.withColumn(DIGEST_HI, F.xxhash64(F.lit("cowrie-a"), *cols)).withColumn(
        DIGEST_LO, F.xxhash64(F.lit("cowrie-b"), *cols)
    )


def drop_exact_repeats(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of every group of identical rows of ``df``.

    ``keep`` optionally names the columns to return; the digest is still taken
    over all columns of ``df``, so rows that differ elsewhere stay apart."""
    digested = with_row_digest(df)
    if keep is not None:
        digested = digested.select(*keep, DIGEST_HI, DIGEST_LO)
    return digested.dropDuplicates([DIGEST_HI, DIGEST_LO]).drop(DIGEST_HI, DIGEST_LO)


def latest_per_key(
    df: DataFrame,
    key: str,
    by: Sequence[Column],
    keep_null_keys: bool = True,
) -> DataFrame:
    """One row per non-NULL ``key``: the row whose ``by`` values are greatest,
    compared left to right with NULL lowest.  Rows with a NULL key are all
    kept when ``keep_null_keys``.  Different rows that tie give any one.

    Implemented as ``max_by`` over a struct of the row, which aggregates
    partially on the map side: a key with millions of versions is reduced to
    one row per task before the shuffle instead of being sorted in one task."""
    keyed = df.where(F.col(key).isNotNull())
    winners = (
        keyed.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in df.columns]), F.struct(*by)).alias("_winner"))
        .select("_winner.*")
    )
    if not keep_null_keys:
        return winners
    return winners.unionByName(df.where(F.col(key).isNull()))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables with the same columns hold the same rows equally often.

    The rows' digests are counted and added up, so neither table is shuffled.  Different
    tables pass as equal with a probability of about 2**-128."""

    def sums(df: DataFrame):
        total = lambda digest: F.sum(F.col(digest).cast("decimal(38,0)"))
        return tuple(with_row_digest(df.select(*a.columns)).agg(F.count(F.lit(1)), total(DIGEST_HI), total(DIGEST_LO)).first())

    return sums(a) == sums(b)
