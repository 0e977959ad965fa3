"""Data-quality jobs: model tests, referential checks and cleaning audits.

The audits read each raw table once: every audited column becomes one
element of an array of structs, the array is filtered and exploded, and the
result is aggregated.  A table with many audited columns is therefore scanned
once, not once per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.functions import numbers as N
from cowrie.functions import times as T
from cowrie.functions import vocabularies as V
from cowrie.functions.categories import is_unmapped, normalize
from cowrie.functions.text import norm, trim_spaces
from cowrie.jobs.common import dimension, first_build_fact, staged
from cowrie.operators.checks import assert_passed, not_null_test, unique_test
from cowrie.operators.dedup import DIGEST_HI, DIGEST_LO, with_row_digest
from cowrie.plans import facts as FX
from cowrie.plans.conversions import conversion_rules, time_rules
from cowrie.sources.raw import read_source, validate_raw_tables
from cowrie.sources.schemas import ROW_KEY


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- model tests -------------------------------------------------------------

def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Uniqueness test on the key of each first-built fact and on
    dim_user.user_id: every non-NULL value occurring more than once."""
    tests = [unique_test("dim_user", dimension(spark, location), "user_id")]
    for spec in FX.FACTS:
        tests.append(unique_test(spec.table, first_build_fact(spark, location, spec), spec.key))
    return _union(tests)


NOT_NULL_TESTS = {
    "dim_user": ("user_id",),
    FX.LIGHTNING.table: ("lightning_id", "user_id"),
    FX.ONCHAIN.table: ("transaction_id", "user_id"),
    FX.P2P.table: ("txn_id", "sender_id", "receiver_id"),
    FX.VAS.table: ("vas_id", "user_id"),
}


def check_not_null(spark: SparkSession, location: str, fail_on_failure: bool = False) -> DataFrame:
    """Not-null tests on dim_user.user_id and on the key and user references
    of each first-built fact: NULL row counts and pass flags.  With
    ``fail_on_failure`` a failed test raises :class:`DataTestFailure`."""
    models = {"dim_user": dimension(spark, location)}
    for spec in FX.FACTS:
        models[spec.table] = first_build_fact(spark, location, spec)
    results = _union(
        [not_null_test(model, models[model], column) for model, cols in NOT_NULL_TESTS.items() for column in cols]
    )
    return assert_passed(results) if fail_on_failure else results


# -- user duplicates and references -----------------------------------------

def duplicate_users_report(spark: SparkSession, location: str) -> DataFrame:
    """User ids exported more than once: copies, distinct versions, and the
    extra fact rows the copies cause (per transaction referencing the id,
    its fact rows beyond one; for P2P a transfer's rows are the product of
    its sender's and receiver's copies)."""
    users = with_row_digest(staged(spark, location, "raw_users"))
    dups = (
        users.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(DIGEST_HI, DIGEST_LO).alias("distinct_versions"),
        )
        .where(F.col("copies") > 1)
    )
    factor = dups.select(F.col("user_id").alias("ref"), F.col("copies").alias("c"))

    extras = []
    for name in ("raw_lightning_txn", "raw_onchain_txn", "raw_vas_transactions"):
        refs = staged(spark, location, name).groupBy(F.col("user_id").alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        extras.append(
            refs.join(factor, "ref").select(
                F.col("ref").alias("user_id"), (F.col("n") * (F.col("c") - 1)).alias("extra")
            )
        )
    p2p = staged(spark, location, "raw_p2p_transactions").select("sender_id", "receiver_id")
    sender_f = factor.select(F.col("ref").alias("sender_id"), F.col("c").alias("cs"))
    receiver_f = factor.select(F.col("ref").alias("receiver_id"), F.col("c").alias("cr"))
    pairs = (
        p2p.groupBy("sender_id", "receiver_id").agg(F.count(F.lit(1)).alias("n"))
        .join(sender_f, "sender_id", "left")
        .join(receiver_f, "receiver_id", "left")
        .where(F.col("cs").isNotNull() | F.col("cr").isNotNull())
    )
    per_transfer = F.col("n") * (F.coalesce("cs", F.lit(1)) * F.coalesce("cr", F.lit(1)) - 1)
    as_sender = pairs.where(F.col("cs").isNotNull()).select(F.col("sender_id").alias("user_id"), per_transfer.alias("extra"))
    as_receiver = pairs.where(
        F.col("cr").isNotNull() & ~F.col("receiver_id").eqNullSafe(F.col("sender_id"))
    ).select(F.col("receiver_id").alias("user_id"), per_transfer.alias("extra"))
    extras += [as_sender, as_receiver]
    added = _union(extras).groupBy("user_id").agg(F.sum("extra").alias("fact_rows_added"))
    return dups.join(added, "user_id", "left").select(
        "user_id", "copies", "distinct_versions",
        F.coalesce(F.col("fact_rows_added"), F.lit(0)).cast("bigint").alias("fact_rows_added"),
    )


USER_REFERENCES = (
    (FX.LIGHTNING.table, "raw_lightning_txn", "user", "user_id"),
    (FX.ONCHAIN.table, "raw_onchain_txn", "user", "user_id"),
    (FX.P2P.table, "raw_p2p_transactions", "sender", "sender_id"),
    (FX.P2P.table, "raw_p2p_transactions", "receiver", "receiver_id"),
    (FX.VAS.table, "raw_vas_transactions", "user", "user_id"),
)


def orphan_user_refs(spark: SparkSession, location: str) -> DataFrame:
    """Transaction user references that match no dimension user, with row
    counts (NULL references form one group).  References are counted first,
    so the anti-join meets one row per distinct reference."""
    known = dimension(spark, location).select(F.col("user_id").alias("user_ref")).distinct()
    parts = []
    for fact, source, role, col in USER_REFERENCES:
        counts = staged(spark, location, source).groupBy(F.col(col).alias("user_ref")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        orphans = counts.join(known, "user_ref", "left_anti")
        parts.append(orphans.select(F.lit(fact).alias("fact_name"), F.lit(role).alias("role"), "user_ref", "n_rows"))
    return _union(parts)


# -- cleaning audits ---------------------------------------------------------

CATEGORY_COLUMNS = {
    "raw_users": (
        ("country", V.COUNTRY), ("kyc_status", V.KYC_STATUS), ("account_type", V.ACCOUNT_TYPE),
        ("status", V.ACCOUNT_STATUS), ("tier", V.TIER),
    ),
    "raw_lightning_txn": (
        ("txn_direction", V.DIRECTION), ("status", V.LIGHTNING_STATUS), ("is_keysend", V.KEYSEND_FLAG),
    ),
    "raw_onchain_txn": (
        ("txn_type", V.TXN_TYPE), ("currency", V.CRYPTO_CURRENCY), ("status", V.ONCHAIN_STATUS),
        ("network", V.NETWORK),
    ),
    "raw_p2p_transactions": (
        ("currency", V.P2P_CURRENCY), ("fee_bearer", V.FEE_BEARER), ("status", V.P2P_STATUS),
        ("payment_method", V.PAYMENT_METHOD), ("dispute_status", V.DISPUTE_STATUS),
    ),
    "raw_vas_transactions": (
        ("service_type", V.SERVICE_TYPE), ("provider", V.PROVIDER), ("currency", V.VAS_CURRENCY),
        ("status", V.VAS_STATUS),
    ),
}


def _reviewed(column: str, vocabulary: V.Vocabulary) -> Column:
    """The staged value, or the raw text in lower case where staging gives NULL."""
    return norm(column) if vocabulary.fallback == "null" else normalize(column, vocabulary).cast("string")


def unmapped_categories_audit(spark: SparkSession, location: str) -> DataFrame:
    """Category values that matched no synonym and took the fallback, with
    their normalized output and raw row counts, per table and column."""
    parts = []
    for table, columns in CATEGORY_COLUMNS.items():
        raw = read_source(spark, location, table)
        cells = F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    _reviewed(col, vocab).alias("normalized_value"),
                    is_unmapped(col, vocab).alias("unmapped"),
                )
                for col, vocab in columns
            ]
        )
        exploded = raw.select(F.explode(F.filter(cells, lambda c: c["unmapped"])).alias("c"))
        parts.append(
            exploded.groupBy("c.column_name", "c.normalized_value")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("source_table"), "column_name", "normalized_value", "n_rows")
        )
    return _union(parts)


def timestamp_shape_audit(spark: SparkSession, location: str) -> DataFrame:
    """For every raw time column: the textual shapes that occur, how many raw
    rows have each, and how many of those are NULL after cleaning."""
    parts = []
    for table, rules in time_rules().items():
        raw = read_source(spark, location, table)
        cells = F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    T.timestamp_shape(col).alias("shape"),
                    parsed.value.isNull().alias("null_after"),
                )
                for col, parsed in rules
            ]
        )
        exploded = raw.select(F.explode(cells).alias("c"))
        parts.append(
            exploded.groupBy("c.column_name", "c.shape")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("c.null_after")).alias("n_null_after"))
            .select(F.lit(table).alias("source_table"), "column_name", "shape", "n_rows", "n_null_after")
        )
    return _union(parts)


def quarantine_rows(raw: DataFrame, table: str, rules: tuple[tuple[str, N.Parsed], ...]) -> DataFrame:
    """One row per raw row and column whose tried conversion failed."""
    cells = F.array(
        *[
            F.struct(
                F.lit(col).alias("source_column"),
                F.col(col).alias("raw_value"),
                parsed.failed.alias("failed"),
            )
            for col, parsed in rules
        ]
    )
    key: Column = trim_spaces(ROW_KEY[table])
    bad = raw.select(key.alias("row_key"), F.explode(F.filter(cells, lambda c: c["failed"])).alias("c"))
    return bad.select(F.lit(table).alias("source_table"), "row_key", "c.source_column", "c.raw_value")


def quarantine_bad_values(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Every raw value the cleaning rules tried and failed to convert, written
    as table ``quarantine`` so bad source values stay visible."""
    from cowrie.jobs.loads import new_store
    from cowrie.sources.tables import TableStore

    parts = [
        quarantine_rows(read_source(spark, location, table), table, rules)
        for table, rules in conversion_rules().items()
    ]
    store = TableStore(spark, warehouse) if warehouse else new_store(spark, "quarantine")
    store.write(_union(parts), "quarantine")
    return store.read("quarantine")


def raw_schema_validation(spark: SparkSession, location: str, stop_on_missing: bool = False) -> DataFrame:
    """Missing, unexpected and non-text columns of the landed raw tables
    (empty when they conform).  Reads file footers only.  With
    ``stop_on_missing`` a missing column raises before anything is staged;
    the star build always checks this way."""
    return validate_raw_tables(spark, location, stop_on_missing=stop_on_missing)
