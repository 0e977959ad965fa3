"""Signals of fraud and money laundering in P2P transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cowrie.jobs.common import current_rows, staged
from cowrie.sources.schemas import LOADER_COLUMN
from cowrie.sources.tables import saved

#: Minutes within which received money counts as passed on, and the tenths of it that
#: must be sent.
PASS_MINUTES, PASSED_TENTHS = 72 * 60, 9
#: Largest relative error of a risk, and the rounds between two writes of all risks.
MAX_ERROR, ROUNDS_AT_ONCE = 1e-5, 4


def naira_transfers(spark: SparkSession, location: str) -> DataFrame:
    """``sender_id``, ``receiver_id``, ``amount_num`` and ``created_at_ts`` of the completed
    naira transfers between two different users whose creation time is known."""
    wanted = (F.col("status_norm") == "completed") & (F.col("currency_norm") == "NGN") & (F.col("amount_num") > 0)
    known = F.col("created_at_ts").isNotNull() & (F.col("sender_id") != "") & (F.col("receiver_id") != "")
    columns = ("sender_id", "receiver_id", "amount_num", "created_at_ts")
    return current_rows(spark, location, "raw_p2p_transactions", columns, wanted & known & (F.col("sender_id") != F.col("receiver_id")))


def passed_on(transfers: DataFrame, minutes: int = PASS_MINUTES, tenths: int = PASSED_TENTHS) -> DataFrame:
    """How much of the money that users received they sent on soon after.

    A received transfer is passed on if the amounts its receiver sent in a later minute,
    at most ``minutes`` after it, add up to ``tenths`` tenths of it.  One sent transfer may
    count for several received ones.

    Each account's time is cut into stretches of ``minutes``.  What was sent in the
    ``minutes`` after a moment is the rest of the moment's own stretch and the start of
    the next one, and both are running totals.  So the work grows with the number of
    transfers, not of pairs, and a busy account is spread over its stretches."""
    days = F.date_diff(F.to_date("created_at_ts"), F.lit("1970-01-01").cast("date")).cast("long")
    minute = days * 1440 + F.hour("created_at_ts") * 60 + F.minute("created_at_ts")
    # Equal amounts received in the same minute have the same answer.
    received = transfers.groupBy(F.col("receiver_id").alias("user_id"), minute.alias("minute"), F.col("amount_num").alias("amount")).agg(F.count(F.lit(1)).alias("n"))
    sent = transfers.groupBy(F.col("sender_id").alias("user_id"), minute.alias("minute")).agg(F.sum("amount_num").alias("sent"))
    nothing = F.lit(None)
    moments = [F.struct((F.col("minute") + shift).alias("at"), F.lit(shift > 0).alias("ends")) for shift in (0, minutes)]
    events = (
        received.select("user_id", "amount", "n", "minute", F.explode(F.array(*moments)).alias("m"))
        .select("user_id", "amount", "n", "minute", "m.*", F.lit(0).cast("decimal(38,18)").alias("sent"))
        .unionByName(
            sent.select(
                "user_id", nothing.cast("decimal(38,18)").alias("amount"), nothing.cast("long").alias("n"), nothing.cast("long").alias("minute"),
                F.col("minute").alias("at"), F.lit(False).alias("ends"), F.col("sent").cast("decimal(38,18)").alias("sent"),
            )
        )
        .withColumn("stretch", F.floor(F.col("at") / minutes))
    )
    stretch = Window.partitionBy("user_id", "stretch")
    up_to = F.sum("sent").over(stretch.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    part = F.when(F.col("ends"), up_to).otherwise(F.sum("sent").over(stretch) - up_to)
    answers = events.withColumn("part", part).where("n IS NOT NULL").groupBy("user_id", "minute", "amount", "n").agg(F.sum("part").alias("after"))
    is_passed = F.col("after") * 10 >= F.col("amount") * tenths
    total = (F.col("amount") * F.col("n")).cast("decimal(38,18)")
    zero = F.lit(0)
    return answers.groupBy("user_id").agg(
        F.sum("n").alias("received"),
        F.sum(total).alias("received_ngn"),
        F.coalesce(F.sum(F.when(is_passed, F.col("n"))), zero).cast("long").alias("passed_on"),
        F.coalesce(F.sum(F.when(is_passed, total)), zero).cast("decimal(38,18)").alias("passed_on_ngn"),
    )


def p2p_pass_through(spark: SparkSession, location: str) -> DataFrame:
    """Users who send on most of the naira they receive within three days, the mark of
    money mules: number and amount of received transfers, and of those passed on."""
    return passed_on(naira_transfers(spark, location))


def spread_risk(amounts: DataFrame, flagged: DataFrame) -> DataFrame:
    """``user_id`` and ``risk`` of everyone whom money of ``flagged`` users (``user_id``)
    reached, directly or through others.

    Flagged users have risk 1, others half the average risk of their senders, weighted by
    ``amounts`` (``sender_id``, ``receiver_id``, ``amount``, one row for each pair).

    Each round carries the risk one transfer further, and what later rounds can still
    add to anyone halves.  They end when nobody new is reached and that remainder is below
    ``MAX_ERROR`` of the smallest risk.  Rounds are joins by sender, whose hubs adaptive
    execution can split; the driver only sees the number of users and the smallest risk."""
    total = amounts.groupBy(F.col("receiver_id").alias("to")).agg(F.sum("amount").alias("total"))
    shares = amounts.join(total, F.col("receiver_id") == F.col("to")).join(flagged, F.col("to") == F.col("user_id"), "left_anti")
    shares = saved(shares.select("sender_id", "receiver_id", (F.col("amount").cast("double") / F.col("total").cast("double") / 2).alias("share")), "risk-shares")
    sources = saved(flagged.select("user_id", F.lit(1.0).alias("risk")), "risk-sources")
    risks, users, rounds = sources, -1, 0
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            received = shares.join(risks.hint("shuffle_hash"), F.col("sender_id") == F.col("user_id")).groupBy("receiver_id")
            risks = sources.unionByName(received.agg(F.sum(F.col("share") * F.col("risk"))).toDF("user_id", "risk"))
        risks = saved(risks, "risks")
        rounds += ROUNDS_AT_ONCE
        reached = risks.agg(F.count(F.lit(1)).alias("users"), F.min("risk").alias("least")).first()
        if reached["users"] == users and 0.5**rounds <= MAX_ERROR * (reached["least"] or 1):
            return risks
        users = reached["users"]


def suspended_users(spark: SparkSession, location: str) -> DataFrame:
    """``user_id`` of the accounts whose latest export is suspended; if several are equally
    late, one suspended is enough."""
    suspended = F.coalesce(F.col("status_norm") == "suspended", F.lit(False))
    latest = F.max(F.struct("updated_at_ts", LOADER_COLUMN, suspended.alias("suspended"))).alias("latest")
    users = staged(spark, location, "raw_users", extra=(LOADER_COLUMN,))
    return users.groupBy("user_id").agg(latest).where("latest.suspended").select("user_id")


def p2p_risk_spread(spark: SparkSession, location: str) -> DataFrame:
    """How much of each user's incoming naira traces back to suspended accounts, through
    any number of transfers, for everyone who sent or received some."""
    amounts = naira_transfers(spark, location).groupBy("sender_id", "receiver_id").agg(F.sum("amount_num").alias("amount"))
    amounts = saved(amounts, "naira-amounts")
    nothing = F.lit(0).cast("decimal(38,18)")
    users = amounts.select(F.col("receiver_id").alias("user_id"), "amount").unionByName(amounts.select(F.col("sender_id").alias("user_id"), nothing.alias("amount")))
    users = saved(users.groupBy("user_id").agg(F.sum("amount").alias("received_ngn")), "naira-users")
    flagged = saved(suspended_users(spark, location).join(users, "user_id", "left_semi"), "flagged-users")
    risks = spread_risk(amounts, flagged)
    marked = users.join(flagged.withColumn("flagged", F.lit(True)), "user_id", "left").join(risks, "user_id", "left")
    return marked.select("user_id", F.coalesce("flagged", F.lit(False)).alias("flagged"), "received_ngn", F.coalesce("risk", F.lit(0.0)).alias("risk"))
