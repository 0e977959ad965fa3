"""Transactions of all channels in one currency, at market rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.functions.numbers import MONEY
from cowrie.jobs.common import current_rows
from cowrie.jobs.ledger import sats_in_btc
from cowrie.jobs.reports import status_group
from cowrie.operators.medians import moving_median

#: Currencies worth one dollar a unit.
DOLLARS = ("USD", "USDT", "USDC")
#: Currencies priced by on-chain transfers that state their value in dollars.
COINS = ("BTC", "ETH")
#: Days whose prices make the rate of the last of them.
RATE_DAYS = 7


def current_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Every transaction of all channels once, as it stands now, except on testnet."""
    mainnet = F.col("network_norm").isNull() | (F.col("network_norm") != "testnet")
    btc = F.coalesce("amount_btc_num", sats_in_btc("amount_sats_int"))
    naira = F.when(F.col("currency_norm") == "NAIRA", "NGN").otherwise(F.col("currency_norm"))
    money = ("amount_num", "currency_norm")
    sources = {
        "lightning": ("raw_lightning_txn", ("lightning_id", "user_id", "created_ts"), ("amount_btc_num", "amount_sats_int"), None, btc, F.lit("BTC")),
        "onchain": ("raw_onchain_txn", ("transaction_id", "user_id", "created_at_ts"), money, mainnet, F.col("amount_num"), naira),
        "p2p": ("raw_p2p_transactions", ("txn_id", "sender_id", "created_at_ts"), money, None, F.col("amount_num"), naira),
        "vas": ("raw_vas_transactions", ("vas_id", "user_id", "created_at_ts"), money, None, F.col("amount_num"), naira),
    }
    ledger = None
    for channel, (table, (key, user, created), columns, where, amount, currency) in sources.items():
        rows = current_rows(spark, location, table, (key, user, created, "status_norm", *columns), where).select(
            F.lit(channel).alias("channel"), F.col(key).alias("txn_key"), F.col(user).alias("user_id"), F.col(created).alias("created_at"),
            "status_norm", currency.alias("currency"), amount.cast(MONEY).alias("amount"),
        )
        ledger = rows if ledger is None else ledger.unionByName(rows)
    return ledger.withColumn("status_group", status_group("status_norm", "channel")).drop("status_norm")


def dollar_rates(spark: SparkSession, location: str) -> DataFrame:
    """``currency``, ``day`` and ``market_rate``: dollars for a bitcoin, an ether and a
    naira, as the median of the prices that users' own transfers recorded in the week up
    to that day.  Coins have the dollar value of completed transfers, the naira has the
    exchange rate of P2P transfers."""
    priced = (F.col("status_norm") == "completed") & F.col("currency_norm").isin(*COINS) & (F.col("amount_num") > 0) & (F.col("usd_value_num") > 0)
    mainnet = F.col("network_norm").isNull() | (F.col("network_norm") != "testnet")
    coins = current_rows(spark, location, "raw_onchain_txn", ("currency_norm", "amount_num", "usd_value_num", "created_at_ts"), priced & mainnet)
    coins = coins.select(
        F.col("currency_norm").alias("currency"), F.to_date("created_at_ts").alias("day"),
        (F.col("usd_value_num").cast("double") / F.col("amount_num").cast("double")).alias("price"),
    )
    naira = current_rows(spark, location, "raw_p2p_transactions", ("exchange_rate_num", "created_at_ts"), F.col("exchange_rate_num") > 1)
    naira = naira.select(F.lit("NGN").alias("currency"), F.to_date("created_at_ts").alias("day"), F.col("exchange_rate_num").cast("double").alias("price"))
    prices = coins.unionByName(naira).where("day IS NOT NULL")
    rate = F.when(F.col("currency") == "NGN", 1 / F.col("median")).otherwise(F.col("median"))
    return moving_median(prices, "currency", "day", "price", RATE_DAYS).select("currency", "day", rate.alias("market_rate"))


def ledger_in_usd(spark: SparkSession, location: str) -> DataFrame:
    """Every transaction of all channels with its value in dollars at the rate of its day,
    so that channels can be compared and added up.

    The value is NULL where there is no rate: for other currencies, without a creation
    time, and if the week before recorded no price."""
    ledger = current_ledger(spark, location).withColumn("day", F.to_date("created_at"))
    rate = F.when(F.col("currency").isin(*DOLLARS), 1.0).otherwise(F.col("market_rate"))
    valued = ledger.join(dollar_rates(spark, location), ["currency", "day"], "left").withColumn("usd_rate", rate)
    return valued.select(
        "channel", "txn_key", "user_id", "created_at", "status_group", "currency", "amount", "usd_rate",
        (F.col("amount").cast("double") * F.col("usd_rate")).alias("amount_usd"),
    )
