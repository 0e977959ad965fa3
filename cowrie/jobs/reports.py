"""Business reports over the staged tables and the first-built facts.

All reports are grouped aggregations: Spark aggregates partially on the map
side, so hot accounts and hot categories are reduced before the shuffle.
Month and day keys are UTC calendar values of the timestamp_ntz columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cowrie.jobs import AS_OF
from cowrie.jobs.common import count_where, dimension, first_build_fact, month_of, ratio, staged, staged_unique
from cowrie.plans import facts as FX
from cowrie.sources.schemas import LOADER_COLUMN

SUCCESS_STATUS = {"lightning": "settled", "onchain": "completed", "p2p": "completed", "vas": "success"}
FAILED_STATUS = {"lightning": "failed", "onchain": "failed", "p2p": "cancelled", "vas": "failed"}


# -- Lightning ---------------------------------------------------------------

def lightning_settlement_rate(spark: SparkSession, location: str) -> DataFrame:
    """Monthly Lightning settlement rate by direction."""
    s = staged_unique(spark, location, "raw_lightning_txn", ("txn_direction_norm", "status_norm", "created_ts")).where(F.col("created_ts").isNotNull())
    status = F.col("status_norm")
    return (
        s.groupBy(month_of("created_ts").alias("month"), "txn_direction_norm")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            count_where(status == "settled").alias("settled"),
            count_where(status == "failed").alias("failed"),
            count_where(status == "pending").alias("pending"),
        )
        .withColumn("settlement_rate", ratio(F.col("settled"), F.col("payments")))
    )


def lightning_settlement_latency(spark: SparkSession, location: str) -> DataFrame:
    """Monthly time from creation to settlement of settled payments."""
    s = staged_unique(spark, location, "raw_lightning_txn", ("status_norm", "settled_at_ts", "created_ts")).where(
        (F.col("status_norm") == "settled") & F.col("created_ts").isNotNull() & F.col("settled_at_ts").isNotNull()
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("created_ts"), F.col("settled_at_ts"))
    secs = F.timestamp_diff("SECOND", F.col("created_ts"), F.col("settled_at_ts"))
    return s.groupBy(month_of("created_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(micros) / F.lit(1_000_000.0)).alias("avg_seconds"),
        F.min(secs).alias("min_seconds"),
        F.max(secs).alias("max_seconds"),
    )


def lightning_fee_rate(spark: SparkSession, location: str) -> DataFrame:
    """Monthly routing fees of settled outbound payments, absolute and in
    parts per million of the amount."""
    s = staged_unique(spark, location, "raw_lightning_txn", ("txn_direction_norm", "amount_sats_int", "fee_sats_int", "status_norm", "created_ts")).where(
        (F.col("status_norm") == "settled")
        & (F.col("txn_direction_norm") == "outbound")
        & F.col("created_ts").isNotNull()
        & F.col("amount_sats_int").isNotNull()
        & F.col("fee_sats_int").isNotNull()
    )
    out = s.groupBy(month_of("created_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("fee_sats_int").alias("fee_sats"),
        F.sum("amount_sats_int").alias("amount_sats"),
    )
    return out.withColumn("fee_ppm", ratio(F.col("fee_sats") * F.lit(1_000_000), F.col("amount_sats")))


def lightning_keysend_share(spark: SparkSession, location: str) -> DataFrame:
    """Monthly share of settled payments sent as keysend (unknown flags left
    out of the denominator)."""
    s = staged_unique(spark, location, "raw_lightning_txn", ("status_norm", "created_ts", "is_keysend_bool")).where(
        (F.col("status_norm") == "settled") & F.col("created_ts").isNotNull()
    )
    out = s.groupBy(month_of("created_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("settled"),
        count_where(F.col("is_keysend_bool")).alias("keysend"),
        count_where(F.col("is_keysend_bool").isNull()).alias("unknown_flag"),
    )
    return out.withColumn("keysend_share", ratio(F.col("keysend"), F.col("settled") - F.col("unknown_flag")))


# -- on-chain ----------------------------------------------------------------

def onchain_monthly_flows(spark: SparkSession, location: str) -> DataFrame:
    """Monthly completed deposits and withdrawals per currency, from the
    on-chain fact rows (dimension duplicates counted as rows)."""
    f = first_build_fact(
        spark, location, FX.ONCHAIN, where=(F.col("status_norm") == "completed") & F.col("created_at_ts").isNotNull()
    )
    return f.groupBy(month_of("created_date").alias("month"), "currency", "txn_type").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").alias("amount"),
        F.sum("usd_value").alias("usd_value"),
        F.sum("fee").alias("fee"),
    )


def onchain_implied_price(spark: SparkSession, location: str) -> DataFrame:
    """Daily implied USD price per coin from completed BTC and ETH transfers
    recording both amount and USD value."""
    s = staged_unique(spark, location, "raw_onchain_txn", ("amount_num", "usd_value_num", "currency_norm", "status_norm", "created_at_ts")).where(
        (F.col("status_norm") == "completed")
        & F.col("currency_norm").isin("BTC", "ETH")
        & F.col("created_at_ts").isNotNull()
        & F.col("usd_value_num").isNotNull()
        & (F.col("amount_num") > 0)
    )
    out = s.groupBy(F.col("created_at_ts").cast("date").alias("day"), "currency_norm").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("usd_value_num").alias("usd_total"),
        F.sum("amount_num").alias("coin_total"),
    )
    return out.withColumn("implied_price", ratio(F.col("usd_total"), F.col("coin_total")))


def onchain_confirmation_profile(spark: SparkSession, location: str) -> DataFrame:
    """Confirmation-count buckets of on-chain transfers by network and status."""
    s = staged_unique(spark, location, "raw_onchain_txn", ("block_number", "confirmations", "status_norm", "network_norm"))
    conf = F.col("confirmations")
    bucket = (
        F.when(conf.isNull(), F.lit("none"))
        .when(conf <= 0, F.lit("0"))
        .when(conf <= 5, F.lit("1-5"))
        .when(conf <= 99, F.lit("6-99"))
        .otherwise(F.lit("100+"))
    )
    return s.groupBy("network_norm", "status_norm", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.count("block_number").alias("with_block"),
    )


def wallet_address_reuse(spark: SparkSession, location: str) -> DataFrame:
    """On-chain addresses used by two or more distinct users."""
    s = staged(spark, location, "raw_onchain_txn")
    addresses = F.array_distinct(
        F.filter(F.array("from_address", "to_address"), lambda a: a.isNotNull() & (a != F.lit("")))
    )
    mentions = s.select("user_id", F.explode(addresses).alias("address"))
    return (
        mentions.groupBy("address")
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("txns"))
        .where(F.col("users") >= 2)
    )


# -- P2P ---------------------------------------------------------------------

def p2p_corridor_volume(spark: SparkSession, location: str) -> DataFrame:
    """Completed P2P volume by sender country, receiver country and currency,
    over the P2P fact rows as a first build writes them."""
    f = first_build_fact(spark, location, FX.P2P, where=F.col("status_norm") == "completed")
    return f.groupBy("sender_country", "receiver_country", "currency").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount").alias("volume"),
        F.sum("fee").alias("fees"),
    )


def p2p_dispute_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Monthly dispute counts and rate of P2P transfers."""
    s = staged_unique(spark, location, "raw_p2p_transactions", ("created_at_ts", "dispute_status_norm")).where(F.col("created_at_ts").isNotNull())
    d = F.col("dispute_status_norm")
    out = s.groupBy(month_of("created_at_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("transfers"),
        count_where(d == "raised").alias("raised"),
        count_where(d == "resolved").alias("resolved"),
        count_where(d == "none").alias("none_status"),
        count_where(d.isNull()).alias("unknown_status"),
    )
    return out.withColumn("dispute_rate", ratio(F.col("raised") + F.col("resolved"), F.col("transfers")))


def p2p_fee_mix(spark: SparkSession, location: str) -> DataFrame:
    """Transfer counts and fees by fee bearer and payment method."""
    s = staged_unique(spark, location, "raw_p2p_transactions", ("fee_num", "fee_bearer_norm", "payment_method_norm"))
    return s.groupBy("fee_bearer_norm", "payment_method_norm").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("fee_num").alias("fee_total"),
        count_where(F.col("fee_num") == 0).alias("zero_fee"),
    )


def top_p2p_senders(spark: SparkSession, location: str, top: int = 100) -> DataFrame:
    """The ``top`` senders by completed naira volume (ties by sender id).

    The per-sender sums are a distributed aggregation; the final ordering is
    a top-k that keeps ``top`` rows per partition before merging."""
    s = staged_unique(spark, location, "raw_p2p_transactions", ("sender_id", "amount_num", "currency_norm", "status_norm")).where(
        (F.col("status_norm") == "completed")
        & (F.col("currency_norm") == "NGN")
        & F.col("sender_id").isNotNull()
        & F.col("amount_num").isNotNull()
    )
    per_sender = s.groupBy("sender_id").agg(
        F.sum("amount_num").alias("volume"), F.count(F.lit(1)).alias("transfers")
    )
    ranked = per_sender.orderBy(F.col("volume").desc(), F.col("sender_id").asc()).limit(top)
    # The ranked set holds at most `top` rows, so numbering it in one window
    # partition is bounded work.
    order = Window.orderBy(F.col("volume").desc(), F.col("sender_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "sender_id", "volume", "transfers"
    )


def pending_ages(transfers: DataFrame, as_of: str) -> DataFrame:
    """Number and naira amount of pending transfers by age at ``as_of``.

    An id counts only when every row of it is pending; a later completed or cancelled
    version resolves it.  Its row created last before ``as_of``, of several the one landed
    last, gives the age and the amount.  All of this is one aggregation by id."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    row = F.struct("created_at_ts", LOADER_COLUMN, "amount_num", "currency_norm")
    per_id = transfers.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.bool_and(F.coalesce(F.col("status_norm") == "pending", F.lit(False))).alias("pending"),
        F.max(F.when(F.col("created_at_ts") < as_of_ts, row)).alias("r"),
    )
    age_days = F.timestamp_diff("DAY", F.col("r.created_at_ts"), as_of_ts)
    bucket = (
        F.when(age_days < 1, F.lit("<1d"))
        .when(age_days < 7, F.lit("1-7d"))
        .when(age_days < 30, F.lit("7-30d"))
        .otherwise(F.lit("30d+"))
    )
    naira = F.when(F.col("r.currency_norm") == "NGN", F.col("r.amount_num"))
    return per_id.where("pending AND r IS NOT NULL").groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("transfers"), F.sum(naira).alias("ngn_amount")
    )


def p2p_pending_aging(spark: SparkSession, location: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Transfers still pending at ``as_of``, bucketed by whole-day age."""
    columns = ("txn_id", "amount_num", "currency_norm", "status_norm", "created_at_ts", LOADER_COLUMN)
    return pending_ages(staged(spark, location, "raw_p2p_transactions", extra=(LOADER_COLUMN,)).select(*columns), as_of)


def p2p_reciprocal_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of users who both sent completed transfers to each other, with
    counts and naira sums each way.  Directed pairs are aggregated first, so
    the self-join only meets one row per direction."""
    s = staged_unique(spark, location, "raw_p2p_transactions", ("sender_id", "receiver_id", "amount_num", "currency_norm", "status_norm")).where(
        (F.col("status_norm") == "completed")
        & F.col("sender_id").isNotNull()
        & F.col("receiver_id").isNotNull()
        & (F.col("sender_id") != "")
        & (F.col("receiver_id") != "")
        & (F.col("sender_id") != F.col("receiver_id"))
    )
    naira = F.when(F.col("currency_norm") == "NGN", F.col("amount_num"))
    directed = s.groupBy("sender_id", "receiver_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(naira).alias("ngn")
    )
    forward = directed.where(F.col("sender_id") < F.col("receiver_id")).select(
        F.col("sender_id").alias("user_a"), F.col("receiver_id").alias("user_b"),
        F.col("n").alias("a_to_b"), F.col("ngn").alias("ngn_a_to_b"),
    )
    backward = directed.where(F.col("sender_id") > F.col("receiver_id")).select(
        F.col("receiver_id").alias("user_a"), F.col("sender_id").alias("user_b"),
        F.col("n").alias("b_to_a"), F.col("ngn").alias("ngn_b_to_a"),
    )
    return forward.join(backward, ["user_a", "user_b"], "inner").select(
        "user_a", "user_b", "a_to_b", "b_to_a", "ngn_a_to_b", "ngn_b_to_a"
    )


def p2p_usd_equivalent(spark: SparkSession, location: str) -> DataFrame:
    """P2P amounts and fees in US dollars."""
    return in_dollars(staged(spark, location, "raw_p2p_transactions"))


def in_dollars(transfers: DataFrame) -> DataFrame:
    """Staged P2P transfers with amount and fee in US dollars.

    The exchange rate is recorded as naira per US dollar.  Naira amounts are
    divided by it; a rate of 1 or less only says that nothing was converted, so
    it counts as no rate.  Dollar and dollar-stablecoin amounts are already
    dollars; other currencies have no dollar rate on record and stay NULL.  Each
    row names the rule it used."""
    cur = F.col("currency_norm")
    rate = F.col("exchange_rate_num")
    usable_rate = F.coalesce(rate > 1, F.lit(False))
    rule = (
        F.when(cur == "NGN", F.when(usable_rate, F.lit("ngn_per_usd_rate")).otherwise(F.lit("no_rate")))
        .when(cur.isin("USD", "USDT", "USDC"), F.lit("already_usd"))
        .otherwise(F.lit("unsupported_currency"))
    )

    def to_usd(amount):
        # Narrow operands leave the quotient 16 decimals instead of 6.
        quotient = F.try_divide(amount.cast("decimal(24,8)"), rate.cast("decimal(14,6)"))
        return F.when((cur == "NGN") & usable_rate, quotient.cast("decimal(38,18)")).when(
            cur.isin("USD", "USDT", "USDC"), amount
        )

    return transfers.select(
        "txn_id", "sender_id", "receiver_id", "currency_norm", "status_norm",
        "amount_num", "fee_num", "exchange_rate_num",
        to_usd(F.col("amount_num")).alias("amount_usd"),
        to_usd(F.col("fee_num")).alias("fee_usd"),
        rule.alias("conversion"),
        "created_at_ts",
    )


# -- VAS ---------------------------------------------------------------------

def vas_provider_performance(spark: SparkSession, location: str) -> DataFrame:
    """Success and failure rates and naira value by provider and service."""
    s = staged_unique(spark, location, "raw_vas_transactions", ("service_type_norm", "provider_norm", "amount_num", "currency_norm", "status_norm"))
    ok = F.col("status_norm") == "success"
    out = s.groupBy("provider_norm", "service_type_norm").agg(
        F.count(F.lit(1)).alias("purchases"),
        count_where(ok).alias("succeeded"),
        count_where(F.col("status_norm") == "failed").alias("failed"),
        F.sum(F.when(ok & (F.col("currency_norm") == "NGN"), F.col("amount_num"))).alias("ngn_value"),
    )
    return out.select(
        "provider_norm", "service_type_norm", "purchases", "succeeded", "failed",
        ratio(F.col("succeeded"), F.col("purchases")).alias("success_rate"), "ngn_value",
    )


def vas_commission_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Monthly commission on successful naira purchases by provider."""
    s = staged_unique(spark, location, "raw_vas_transactions", ("provider_norm", "amount_num", "currency_norm", "status_norm", "commission_num", "created_at_ts")).where(
        (F.col("status_norm") == "success") & (F.col("currency_norm") == "NGN") & F.col("created_at_ts").isNotNull()
    )
    return s.groupBy(month_of("created_at_ts").alias("month"), "provider_norm").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("commission_num").alias("commission"),
        F.sum("amount_num").alias("amount"),
    )


def vas_retry_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Purchase outcomes by number of retries."""
    s = staged_unique(spark, location, "raw_vas_transactions", ("status_norm", "retry_count_int"))
    out = s.groupBy("retry_count_int").agg(
        F.count(F.lit(1)).alias("purchases"),
        count_where(F.col("status_norm") == "success").alias("succeeded"),
        count_where(F.col("status_norm") == "failed").alias("failed"),
    )
    return out.withColumn("success_rate", ratio(F.col("succeeded"), F.col("purchases")))


# -- users -------------------------------------------------------------------

def user_segment_mix(spark: SparkSession, location: str) -> DataFrame:
    """Users and dimension rows by country, KYC status, tier and status."""
    d = dimension(spark, location)
    return d.groupBy("country", "kyc_status", "tier", "account_status").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows")
    )


def dormant_users(spark: SparkSession, location: str, as_of: str = "2025-01-01 00:00:00", days: int = 90) -> DataFrame:
    """Active users whose latest login is more than ``days`` before ``as_of``."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    d = dimension(spark, location).where(F.col("account_status") == "active")
    latest = d.groupBy("user_id").agg(F.max("last_login").alias("last_login"))
    return latest.where(
        F.col("last_login").isNotNull() & (F.col("last_login") < F.timestamp_add("DAY", F.lit(-days), as_of_ts))
    ).select(
        "user_id", "last_login", F.timestamp_diff("DAY", F.col("last_login"), as_of_ts).cast("int").alias("days_idle")
    )


def kyc_verification_lag(spark: SparkSession, location: str) -> DataFrame:
    """Hours from sign-up to verification of verified users, by sign-up month."""
    d = (
        dimension(spark, location)
        .where((F.col("kyc_status") == "verified") & F.col("created_at").isNotNull() & F.col("verification_date").isNotNull())
        .select("user_id", "created_at", "verification_date")
        .distinct()
    )
    lag = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("verification_date")) / F.lit(3_600_000_000.0)
    return d.withColumn("lag_hours", lag).groupBy(month_of("created_at").alias("month")).agg(
        F.count_distinct("user_id").alias("users"),
        F.avg("lag_hours").alias("avg_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        count_where(F.col("lag_hours") < 0).alias("negative_lags"),
    )


def user_age_bands(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct users by age band (on ``as_of``) and country."""
    s = staged_unique(spark, location, "raw_users", ("user_id", "country_norm", "age"), as_of=as_of)
    age = F.col("age")
    band = (
        F.when(age.isNull(), F.lit("unknown"))
        .when(age < 18, F.lit("under_18"))
        .when(age <= 24, F.lit("18-24"))
        .when(age <= 34, F.lit("25-34"))
        .when(age <= 44, F.lit("35-44"))
        .when(age <= 54, F.lit("45-54"))
        .when(age <= 64, F.lit("55-64"))
        .otherwise(F.lit("65+"))
    )
    return s.groupBy("country_norm", band.alias("band")).agg(F.count_distinct("user_id").alias("users"))


def shared_phone_users(spark: SparkSession, location: str) -> DataFrame:
    """Phone numbers (at least 7 characters) held by two or more users, with
    the sorted user ids.  Pairs are deduplicated before grouping, so each list
    holds one entry per distinct user."""
    s = staged(spark, location, "raw_users")
    pairs = (
        s.where(F.col("phone_clean").isNotNull() & (F.length("phone_clean") >= 7))
        .select("phone_clean", "user_id")
        .distinct()
    )
    return (
        pairs.groupBy("phone_clean")
        .agg(F.count(F.lit(1)).alias("users"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
        .where(F.col("users") >= 2)
    )


# -- across channels ---------------------------------------------------------

def _facts_ledger(spark: SparkSession, location: str, with_creation_time: bool = False, dim: DataFrame | None = None) -> DataFrame:
    """The four first-build facts in one common shape.  With
    ``with_creation_time`` only transactions whose creation time is known are
    kept, filtered on the staged rows so the filter precedes the joins.  ``dim`` is used in
    place of the whole user dimension."""
    dim = dimension(spark, location) if dim is None else dim

    def rows(name: str, cursor: str) -> DataFrame:
        s = staged(spark, location, name)
        return s.where(F.col(cursor).isNotNull()) if with_creation_time else s

    lightning = FX.lightning_fact(rows("raw_lightning_txn", "created_ts"), dim).select(
        F.lit("lightning").alias("channel"), F.col("lightning_id").alias("txn_key"), "user_id",
        F.lit(None).cast("string").alias("counterparty"), F.col("amount_btc").alias("amount"),
        F.lit("BTC").alias("currency"), "status", F.col("created_ts").alias("created_at"),
    )
    onchain = FX.onchain_fact(rows("raw_onchain_txn", "created_at_ts"), dim).select(
        F.lit("onchain").alias("channel"), F.col("transaction_id").alias("txn_key"), "user_id",
        F.lit(None).cast("string").alias("counterparty"), "amount", "currency", "status",
        F.col("created_date").alias("created_at"),
    )
    p2p = FX.p2p_fact(rows("raw_p2p_transactions", "created_at_ts"), dim).select(
        F.lit("p2p").alias("channel"), F.col("txn_id").alias("txn_key"), F.col("sender_id").alias("user_id"),
        F.col("receiver_id").alias("counterparty"), "amount", "currency", "status", "created_at",
    )
    vas = FX.vas_fact(rows("raw_vas_transactions", "created_at_ts"), dim).select(
        F.lit("vas").alias("channel"), F.col("vas_id").alias("txn_key"), "user_id",
        F.lit(None).cast("string").alias("counterparty"), "amount", "currency", "status", "created_at",
    )
    return lightning.unionByName(onchain).unionByName(p2p).unionByName(vas)


def status_group(status, channel) -> F.Column:
    success = F.col(status).isin("settled", "completed", "success")
    failed = (F.col(status) == "failed") | ((F.col(channel) == "p2p") & (F.col(status) == "cancelled"))
    return (
        F.when(F.col(status).isNull(), F.lit(None).cast("string"))
        .when(success, F.lit("success"))
        .when(failed, F.lit("failed"))
        .when(F.col(status) == "pending", F.lit("pending"))
        .otherwise(F.lit("other"))
    )


def unified_transactions(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """One ledger of the four facts with a shared success/failure status
    group, written as table ``fact_transactions`` and returned from storage."""
    from cowrie.jobs.loads import new_store
    from cowrie.sources.tables import TableStore

    users, copies = FX.split_by_copies(dimension(spark, location))
    ledger = _facts_ledger(spark, location, dim=users).select(
        "channel", "txn_key", "user_id", "counterparty", "amount", "currency", "status",
        status_group("status", "channel").alias("status_group"), "created_at",
    )
    store = TableStore(spark, warehouse) if warehouse else new_store(spark, "ledger")
    rows = ledger.withColumn(FX.PARTITION_COLUMN, month_of("created_at")).hint("rebalance", FX.PARTITION_COLUMN)
    # Only P2P transfers have a counterparty, which is their receiver.
    rows = FX.repeat_in_place(rows, copies, {"user_id": {}, "counterparty": {}})
    store.write(rows, "fact_transactions", [FX.PARTITION_COLUMN])
    return store.read("fact_transactions").select(*ledger.columns)


def daily_channel_activity(spark: SparkSession, location: str) -> DataFrame:
    """Daily transactions, successes, failures and distinct users per channel."""
    ledger = _facts_ledger(spark, location, with_creation_time=True)
    succeeded = F.col("status") == F.create_map(*[F.lit(x) for kv in SUCCESS_STATUS.items() for x in kv])[F.col("channel")]
    failed = F.col("status") == F.create_map(*[F.lit(x) for kv in FAILED_STATUS.items() for x in kv])[F.col("channel")]
    return ledger.groupBy("channel", F.col("created_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("txns"),
        count_where(succeeded).alias("succeeded"),
        count_where(failed).alias("failed"),
        F.count_distinct("user_id").alias("users"),
    )


def activity(spark: SparkSession, location: str) -> DataFrame:
    """(user reference, role, creation time) of every transaction after
    dropping exact repeated raw rows."""
    refs = []
    for name, at, roles in (
        ("raw_lightning_txn", "created_ts", {"lightning": "user_id"}),
        ("raw_onchain_txn", "created_at_ts", {"onchain": "user_id"}),
        ("raw_vas_transactions", "created_at_ts", {"vas": "user_id"}),
        ("raw_p2p_transactions", "created_at_ts", {"p2p_sent": "sender_id", "p2p_received": "receiver_id"}),
    ):
        s = staged_unique(spark, location, name, (at, *roles.values()))
        parties = [F.struct(F.col(c).alias("user_ref"), F.lit(role).alias("role")) for role, c in roles.items()]
        refs.append(s.select(F.explode(F.array(*parties)).alias("party"), F.col(at).alias("at")).select("party.*", "at"))
    out = refs[0]
    for r in refs[1:]:
        out = out.unionByName(r)
    return out


def user_activity_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per dimension user: transactions per channel and first and last
    transaction time.  Activity is aggregated per (user, role) before it is
    joined to the distinct users, so the join meets at most five rows per
    user however busy the account."""
    act = activity(spark, location).where(F.col("user_ref").isNotNull())
    roles = ["lightning", "onchain", "p2p_sent", "p2p_received", "vas"]
    per_user = act.groupBy("user_ref").agg(
        *[count_where(F.col("role") == r).alias(f"n_{r}") for r in roles],
        F.min("at").alias("first_txn_at"),
        F.max("at").alias("last_txn_at"),
    )
    users = dimension(spark, location).select("user_id").distinct()
    j = users.join(per_user, users.user_id == per_user.user_ref, "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "user_id",
        F.coalesce(F.col("n_lightning"), zero).alias("lightning_txns"),
        F.coalesce(F.col("n_onchain"), zero).alias("onchain_txns"),
        F.coalesce(F.col("n_p2p_sent"), zero).alias("p2p_sent"),
        F.coalesce(F.col("n_p2p_received"), zero).alias("p2p_received"),
        F.coalesce(F.col("n_vas"), zero).alias("vas_txns"),
        "first_txn_at",
        "last_txn_at",
    )


def user_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Monthly sign-up cohorts and how many of their users transact in each
    later month.  Activity is reduced to distinct (user, month) pairs before
    the join, so a busy account contributes one row per active month."""
    cohorts = (
        dimension(spark, location)
        .groupBy("user_id")
        .agg(F.min("created_at").alias("first_created"))
        .where(F.col("first_created").isNotNull())
        .select("user_id", month_of("first_created").alias("cohort_month"))
    )
    act = (
        activity(spark, location)
        .where((F.col("role") != "p2p_received") & F.col("user_ref").isNotNull() & F.col("at").isNotNull())
        .select(F.col("user_ref").alias("user_id"), month_of("at").alias("active_month"))
        .distinct()
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    months_since = (
        (F.year("active_month") - F.year("cohort_month")) * 12 + F.month("active_month") - F.month("cohort_month")
    ).cast("int")
    active = (
        cohorts.join(act, "user_id")
        .withColumn("months_since", months_since)
        .where(F.col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_users", "active_users")


def user_concentration(spark: SparkSession, location: str, top: int = 5) -> DataFrame:
    """The ``top`` busiest user references per channel and their share of the
    channel's rows (raw repeats counted).  Each channel's ranking is a
    distributed top-k over its per-reference counts."""
    parts = []
    for channel, name, col in (
        ("lightning", "raw_lightning_txn", "user_id"),
        ("onchain", "raw_onchain_txn", "user_id"),
        ("p2p", "raw_p2p_transactions", "sender_id"),
        ("vas", "raw_vas_transactions", "user_id"),
    ):
        s = staged(spark, location, name)
        counts = s.groupBy(F.col(col).alias("user_ref")).agg(F.count(F.lit(1)).alias("n_rows"))
        total = counts.select(F.sum("n_rows")).scalar()
        order = [F.col("n_rows").desc(), F.col("user_ref").asc_nulls_last()]
        top_refs = counts.orderBy(*order).limit(top)
        ranked = top_refs.select(
            F.lit(channel).alias("channel"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "user_ref",
            "n_rows",
        )
        parts.append(
            ranked.select("channel", "rank", "user_ref", "n_rows", ratio(F.col("n_rows"), total).alias("share"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- operations --------------------------------------------------------------

ROUTE_HINTS_SCHEMA = "array<struct<node:string,chan:string,fee_ppm:bigint>>"


def route_hint_fees(spark: SparkSession, location: str) -> DataFrame:
    """Fee profile of the private-channel route hints attached to Lightning
    payments: per hint node, the payments naming it, the channels seen and
    the advertised fee rate (parts per million).

    ``route_hints`` is JSON text passed through staging unparsed; it is read
    here with ``from_json`` (JVM side).  Text that is not a JSON list of hints
    is skipped.  Exact repeated raw rows are dropped first."""
    s = staged_unique(spark, location, "raw_lightning_txn", ("lightning_id", "route_hints")).where(F.col("route_hints").isNotNull())
    hints = s.select(
        "lightning_id", F.explode(F.from_json("route_hints", ROUTE_HINTS_SCHEMA)).alias("h")
    ).where(F.col("h.node").isNotNull())
    return hints.groupBy(F.col("h.node").alias("node")).agg(
        F.count(F.lit(1)).alias("hints"),
        F.count_distinct("lightning_id").alias("payments"),
        F.count_distinct("h.chan").alias("channels"),
        F.min("h.fee_ppm").alias("min_fee_ppm"),
        F.avg("h.fee_ppm").alias("avg_fee_ppm"),
        F.max("h.fee_ppm").alias("max_fee_ppm"),
    )


def vas_error_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Failed service purchases by provider, error message and provider
    response code, so operations can see which provider fails how.

    The response code is the ``code`` field of a JSON ``api_response``;
    responses that are HTML pages count as ``html`` and anything else
    unreadable as ``unparsed``.  Exact repeated raw rows are dropped first."""
    s = staged_unique(spark, location, "raw_vas_transactions", ("provider_norm", "amount_num", "currency_norm", "status_norm", "error_message", "api_response")).where(F.col("status_norm") == "failed")
    response = F.col("api_response")
    code = (
        F.when(response.isNull(), F.lit(None).cast("string"))
        .when(F.lower(F.ltrim(response)).startswith("<"), F.lit("html"))
        .otherwise(F.coalesce(F.get_json_object(response, "$.code"), F.lit("unparsed")))
    )
    return s.groupBy("provider_norm", "error_message", code.alias("response_code")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.sum(F.when(F.col("currency_norm") == "NGN", F.col("amount_num"))).alias("ngn_amount"),
    )


def _address_kind(c: str) -> F.Column:
    col = F.col(c)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(col == "", F.lit("blank"))
        .when(col.rlike(r"^0x[0-9a-fA-F]{40}\z"), F.lit("evm"))
        .when(col.rlike(r"^(bc1|tb1)[0-9a-z]{8,87}\z"), F.lit("bitcoin_segwit"))
        .when(col.rlike(r"^[13][1-9A-HJ-NP-Za-km-z]{25,34}\z"), F.lit("bitcoin_legacy"))
        .otherwise(F.lit("other"))
    )


def onchain_address_format_audit(spark: SparkSession, location: str) -> DataFrame:
    """On-chain transfers by currency and the textual format of their from and
    to addresses (EVM ``0x`` hex, Bitcoin segwit or legacy, blank, NULL or
    other), with a flag for combinations where an address cannot belong to the
    currency's chain (a Bitcoin-format address on ETH, USDT or USDC, or an EVM
    address on BTC).  Raw repeats count as rows."""
    s = staged(spark, location, "raw_onchain_txn")
    out = s.groupBy(
        "currency_norm", _address_kind("from_address").alias("from_kind"), _address_kind("to_address").alias("to_kind")
    ).agg(F.count(F.lit(1)).alias("txns"))
    bitcoin = ["bitcoin_segwit", "bitcoin_legacy"]
    evm_coin = F.col("currency_norm").isin("ETH", "USDT", "USDC")
    mismatch = (
        (F.col("currency_norm") == "BTC") & ((F.col("from_kind") == "evm") | (F.col("to_kind") == "evm"))
    ) | (evm_coin & (F.col("from_kind").isin(*bitcoin) | F.col("to_kind").isin(*bitcoin)))
    return out.withColumn("mismatch", F.coalesce(mismatch, F.lit(False)))
