"""Fact models: staged transactions enriched with user attributes.

Every fact is its staging model, renamed, plus user attributes copied from the
dimension at load time through a left outer join on the trimmed,
case-sensitive user reference.  The P2P fact joins the dimension twice, once
per role.  Facts are stored partitioned by the month of their creation time
so that a month can be rebuilt alone and time filters prune whole folders.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowrie.operators.joins import busy_keys, enrich, enrich_in_place

USER_ATTRIBUTES = {"username": "username", "country": "country", "account_type": "account_type"}
SENDER_ATTRIBUTES = {"sender_username": "username", "sender_country": "country"}
RECEIVER_ATTRIBUTES = {"receiver_username": "username", "receiver_country": "country"}

PARTITION_COLUMN = "created_month"


@dataclass(frozen=True)
class FactSpec:
    table: str  # stored table name
    source: str  # raw table it is loaded from
    key: str  # unique key used by upserts
    cursor: str  # creation time in the fact
    staged_cursor: str  # creation time in the staging model
    columns: tuple[str, ...]  # output columns, in order
    #: user references and the attributes copied for each
    references: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: {"user_id": USER_ATTRIBUTES}, hash=False)


LIGHTNING = FactSpec(
    "fact_lightning_txn",
    "raw_lightning_txn",
    "lightning_id",
    "created_ts",
    "created_ts",
    (
        "lightning_id", "payment_hash", "user_id", "username", "country", "account_type",
        "txn_direction", "amount_sats", "amount_btc", "fee_sats", "status", "payment_request",
        "destination", "route_hints", "is_keysend", "preimage", "memo", "txn_timestamp",
        "settled_at_ts", "expiry_ts", "created_ts",
    ),
)
ONCHAIN = FactSpec(
    "fact_onchain_txn",
    "raw_onchain_txn",
    "transaction_id",
    "created_date",
    "created_at_ts",
    (
        "transaction_id", "txn_hash", "user_id", "username", "country", "account_type",
        "txn_type", "amount", "currency", "usd_value", "fee", "from_address", "to_address",
        "block_number", "confirmations", "status", "network", "created_date", "completed_date",
        "notes",
    ),
)
P2P = FactSpec(
    "fact_p2p_txn",
    "raw_p2p_transactions",
    "txn_id",
    "created_at",
    "created_at_ts",
    (
        "txn_id", "sender_id", "sender_username", "sender_country", "receiver_id",
        "receiver_username", "receiver_country", "amount", "currency", "fee", "status",
        "created_at", "completed_at",
    ),
    {"sender_id": SENDER_ATTRIBUTES, "receiver_id": RECEIVER_ATTRIBUTES},
)
VAS = FactSpec(
    "fact_vas_txn",
    "raw_vas_transactions",
    "vas_id",
    "created_at",
    "created_at_ts",
    (
        "vas_id", "user_id", "username", "country", "account_type", "service_type", "provider",
        "product_code", "recipient_number", "amount", "currency", "commission", "retry_count",
        "status", "transaction_date", "completed_date", "created_at", "external_reference",
        "error_message", "api_response",
    ),
)

FACTS = (LIGHTNING, ONCHAIN, P2P, VAS)
FACT_BY_TABLE = {f.table: f for f in FACTS}


def _renamed(staged: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename staged columns; columns not named keep their names, so any
    carried extra columns pass through."""
    return staged.select(*[F.col(c).alias(renames.get(c, c)) for c in staged.columns])


def lightning_fact(staged: DataFrame, dim: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    renamed = _renamed(
        staged,
        {
            "txn_direction_norm": "txn_direction",
            "amount_sats_int": "amount_sats",
            "amount_btc_num": "amount_btc",
            "fee_sats_int": "fee_sats",
            "status_norm": "status",
            "is_keysend_bool": "is_keysend",
        },
    )
    return enrich(renamed, dim, "user_id", "user_id", USER_ATTRIBUTES).select(*LIGHTNING.columns, *carry)


def onchain_fact(staged: DataFrame, dim: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    renamed = _renamed(
        staged,
        {
            "amount_num": "amount",
            "currency_norm": "currency",
            "usd_value_num": "usd_value",
            "fee_num": "fee",
            "status_norm": "status",
            "network_norm": "network",
            "created_at_ts": "created_date",
            "completed_date_ts": "completed_date",
        },
    )
    return enrich(renamed, dim, "user_id", "user_id", USER_ATTRIBUTES).select(*ONCHAIN.columns, *carry)


def p2p_fact(staged: DataFrame, dim: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    renamed = staged.select(
        "txn_id",
        "sender_id",
        "receiver_id",
        F.col("amount_num").alias("amount"),
        F.col("currency_norm").alias("currency"),
        F.col("fee_num").alias("fee"),
        F.col("status_norm").alias("status"),
        F.col("created_at_ts").alias("created_at"),
        F.col("completed_at_ts").alias("completed_at"),
        *carry,
    )
    with_sender = enrich(renamed, dim, "sender_id", "user_id", SENDER_ATTRIBUTES)
    with_both = enrich(with_sender, dim, "receiver_id", "user_id", RECEIVER_ATTRIBUTES)
    return with_both.select(*P2P.columns, *carry)


def vas_fact(staged: DataFrame, dim: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    renamed = _renamed(
        staged,
        {
            "service_type_norm": "service_type",
            "provider_norm": "provider",
            "amount_num": "amount",
            "currency_norm": "currency",
            "commission_num": "commission",
            "retry_count_int": "retry_count",
            "status_norm": "status",
            "transaction_date_ts": "transaction_date",
            "completed_date_ts": "completed_date",
            "created_at_ts": "created_at",
        },
    )
    return enrich(renamed, dim, "user_id", "user_id", USER_ATTRIBUTES).select(*VAS.columns, *carry)


BUILDERS = {
    LIGHTNING.table: lightning_fact,
    ONCHAIN.table: onchain_fact,
    P2P.table: p2p_fact,
    VAS.table: vas_fact,
}


def with_partition(fact: DataFrame, spec: FactSpec) -> DataFrame:
    """Add the storage partition column (first day of the creation month) and
    cluster rows by it for the write.

    The rebalance hint shuffles by month so each task writes few month
    folders, and lets adaptive execution split a month that holds a large
    share of the rows and merge small ones, so files come out evenly sized
    without a sampling pass over the input."""
    keyed = fact.withColumn(PARTITION_COLUMN, F.trunc(F.col(spec.cursor).cast("date"), "month"))
    return keyed.hint("rebalance", PARTITION_COLUMN)


def split_by_copies(dim: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The dimension without the ids that have very many copies, such as a blank one, and
    the rows of those ids, or None."""
    busy = busy_keys(dim, "user_id")
    if not busy:
        return dim, None
    is_busy = F.coalesce(F.col("user_id").isin(busy), F.lit(False))
    return dim.where(~is_busy), dim.where(is_busy)


def repeat_in_place(rows: DataFrame, copies: DataFrame | None, references: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Join the ``copies`` of busy ids to ``rows`` that are clustered by month.

    Each transaction of such an id gives as many rows as the id has copies.  They arise
    after the rows are sorted for the write, so what is shuffled and held in memory grows
    with the transactions, not with the repeated rows."""
    if copies is None:
        return rows
    # Spark drops a sort below a join, unless a condition that it can't move is between them.
    rows = rows.sortWithinPartitions(PARTITION_COLUMN).where(F.spark_partition_id() >= 0)
    for reference, attributes in references.items():
        rows = enrich_in_place(rows, copies, reference, "user_id", attributes)
    return rows


def rows_by_month(staged: DataFrame, dim: DataFrame, spec: FactSpec) -> DataFrame:
    """The fact rows of ``staged``, ready to be written by month."""
    few, copies = split_by_copies(dim)
    return repeat_in_place(with_partition(BUILDERS[spec.table](staged, few), spec), copies, spec.references)


def without_partition(stored: DataFrame, spec: FactSpec) -> DataFrame:
    return stored.select(*spec.columns)
