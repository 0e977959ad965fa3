"""Personal data: a star that may be shared with analysts, and erasure on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.functions.text import trim_spaces
from cowrie.jobs import AS_OF
from cowrie.jobs.loads import builder, new_store
from cowrie.plans import facts as FX
from cowrie.plans.star import DIMENSION_TABLE
from cowrie.plans.staging import stage_users
from cowrie.sources.raw import read_source
from cowrie.sources.schemas import LOADER_COLUMN
from cowrie.sources.tables import TableStore, new_run_dir

#: Columns of the published tables besides the keys of users.  Left out are names,
#: contacts, addresses, hashes, payment requests, nodes, free text, provider messages,
#: and what finds a transfer on the public blockchain or at a provider.
PUBLISHED_COLUMNS = {
    DIMENSION_TABLE: (
        "country", "kyc_status", "account_type", "account_status", "tier", "registration_source",
        "created_at", "last_login", "verification_date", "updated_at",
    ),
    FX.LIGHTNING.table: (
        "lightning_id", "country", "account_type", "txn_direction", "amount_sats", "amount_btc", "fee_sats",
        "status", "is_keysend", "txn_timestamp", "settled_at_ts", "expiry_ts", "created_ts",
    ),
    FX.ONCHAIN.table: (
        "transaction_id", "country", "account_type", "txn_type", "amount", "currency", "usd_value", "fee",
        "confirmations", "status", "network", "created_date", "completed_date",
    ),
    FX.P2P.table: (
        "txn_id", "sender_country", "receiver_country", "amount", "currency", "fee", "status", "created_at", "completed_at",
    ),
    FX.VAS.table: (
        "vas_id", "country", "account_type", "service_type", "provider", "product_code", "amount", "currency",
        "commission", "retry_count", "status", "transaction_date", "completed_date", "created_at",
    ),
}
#: References to users, and the keys that replace them.
USER_KEYS = {"user_id": "user_key", "sender_id": "sender_key", "receiver_id": "receiver_key"}


def pseudonym(user_id: Column | str, secret: str) -> Column:
    """SHA-256 of the secret followed by the id: equal ids have equal pseudonyms, and
    without the secret nobody can compute them from a list of ids.  NULL stays NULL."""
    return F.sha2(F.concat(F.lit(secret), user_id), 256)


def published(table: DataFrame, name: str, secret: str) -> DataFrame:
    """The columns of a star table that may be shared, with keys in place of user ids."""
    keys = [pseudonym(F.col(column), secret).alias(key) for column, key in USER_KEYS.items() if column in table.columns]
    if name == DIMENSION_TABLE:
        keys.append(F.year("date_of_birth").alias("birth_year"))
    return table.select(*keys, *PUBLISHED_COLUMNS[name])


def publish_star(star: TableStore, target: TableStore, secret: str) -> None:
    """Write the published dimension and facts of a built star to another store."""
    for name in PUBLISHED_COLUMNS:
        target.write(published(star.read(name), name, secret), name)


def publish_pseudonymous_star(spark: SparkSession, location: str, secret: str = "test-secret", warehouse: str | None = None) -> DataFrame:
    """Build the star and publish a copy in which users stay distinguishable and joinable
    but can't be recognized.  Returns the published dimension.

    The default secret is for trials only.  Keep the real one: with it, later copies
    use the same keys."""
    star = new_store(spark, "star")
    builder(spark, location, star).run()
    target = TableStore(spark, warehouse) if warehouse else new_store(spark, "published")
    publish_star(star, target, secret)
    return target.read(DIMENSION_TABLE)


#: User references of the raw transaction tables, and the columns that are emptied where
#: a user is erased: free text, contacts, provider messages, addresses, hashes and nodes.
ERASED_COLUMNS = {
    "raw_lightning_txn": (("user_id",), ("payment_hash", "payment_request", "destination", "route_hints", "preimage", "memo")),
    "raw_onchain_txn": (("user_id",), ("txn_hash", "from_address", "to_address", "notes")),
    "raw_p2p_transactions": (("sender_id", "receiver_id"), ("reference_number", "description")),
    "raw_vas_transactions": (("user_id",), ("recipient_number", "external_reference", "error_message", "api_response")),
}


def _account(column: str) -> Column:
    """The account that a raw reference names, in any case and with outer spaces."""
    return F.upper(trim_spaces(column))


def closed_accounts(raw_users: DataFrame) -> DataFrame:
    """``account`` of those whose latest export is closed; if several are equally late,
    one closed is enough."""
    closed = F.coalesce(F.col("status_norm") == "closed", F.lit(False)).alias("closed")
    latest = F.max(F.struct("updated_at_ts", LOADER_COLUMN, closed)).alias("latest")
    users = stage_users(raw_users, AS_OF, extra=(LOADER_COLUMN,)).where("user_id != ''")
    return users.groupBy(F.upper("user_id").alias("account")).agg(latest).where("latest.closed").select("account")


def without_accounts(raw: DataFrame, table: str, accounts: DataFrame) -> DataFrame:
    """A raw transaction table in which no row names one of the ``accounts``, with
    ``_changed`` for rows that did.  Amounts, states and times stay."""
    references, personal = ERASED_COLUMNS[table]
    for column in references:
        found = accounts.select(F.col("account").alias(f"_{column}"))
        raw = raw.join(found, _account(column) == F.col(f"_{column}"), "left")
    named = {column: F.col(f"_{column}").isNotNull() for column in references}
    changed = F.greatest(*named.values(), F.lit(False))
    emptied = {column: F.when(~named.get(column, changed), F.col(column)) for column in (*references, *personal)}
    return raw.withColumns({"_changed": changed, **emptied}).drop(*(f"_{column}" for column in references))


def erase_closed_accounts(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Write copies of the five raw tables without the personal data of closed accounts,
    build the star from them, and report what changed in each table.

    Users' exports are deleted; their transactions stay for the books, without reference
    to them.  The old tables are only read, so they are intact whatever happens; remove
    them once the new ones are in use."""
    target = target or new_run_dir(spark, "erased")
    users = read_source(spark, location, "raw_users")
    accounts = closed_accounts(users)
    copies = {"raw_users": users.join(accounts, _account("user_id") == F.col("account"), "left_anti").withColumn("_changed", F.lit(False))}
    copies |= {table: without_accounts(read_source(spark, location, table), table, accounts) for table in ERASED_COLUMNS}
    report = []
    for table, copy in copies.items():
        copy.drop("_changed").write.parquet(f"{target}/{table}.parquet")
        changed = copy.agg(F.count_if("_changed")).first()[0]
        rows = read_source(spark, target, table).count()
        report.append((table, read_source(spark, location, table).count() - rows, changed, rows))
    builder(spark, target, TableStore(spark, f"{target}/star")).run()
    return spark.createDataFrame(report, "table_name string, rows_deleted long, rows_changed long, row_count long")
