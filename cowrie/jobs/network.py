"""Network jobs over users: transfer clusters, referral chains and shared identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.jobs.common import staged
from cowrie.operators.graph import bfs_depth, connected_components


def p2p_transfer_components(spark: SparkSession, location: str) -> DataFrame:
    """Connected clusters of users linked by completed P2P transfers, for
    network and fraud-ring analysis: each user's component id (the smallest
    user id in it) and the component size."""
    s = staged(spark, location, "raw_p2p_transactions").where(
        (F.col("status_norm") == "completed")
        & F.col("sender_id").isNotNull()
        & F.col("receiver_id").isNotNull()
        & (F.col("sender_id") != "")
        & (F.col("receiver_id") != "")
    )
    edges = s.select(F.col("sender_id").alias("src"), F.col("receiver_id").alias("dst"))
    vertices = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    cc = connected_components(vertices, edges)
    return cc.select(
        F.col("id").alias("user_id"),
        F.col("component").alias("component_id"),
        F.col("size").alias("component_size"),
    )


def referral_chain_depth(spark: SparkSession, location: str) -> DataFrame:
    """Referral hops from each user back to a user who joined without a
    referral (NULL when every path loops).  A user is referred by every other
    user whose referral code equals its ``referred_by``; copies of a user id
    pool their referrers."""
    users = staged(spark, location, "raw_users").select("user_id", "referral_code", "referred_by")
    referrers = users.where(F.col("referral_code").isNotNull()).select(
        F.col("user_id").alias("parent"), F.col("referral_code").alias("code")
    )
    referred = users.where(F.col("referred_by").isNotNull()).select(
        F.col("user_id").alias("child"), F.col("referred_by").alias("code")
    )
    edges = (
        referred.join(referrers, "code")
        .where(F.col("child") != F.col("parent"))
        .select("parent", "child")
        .distinct()
    )
    vertices = users.select(F.col("user_id").alias("id"))
    depth = bfs_depth(vertices, edges)
    return depth.where(F.col("id") != "").select(F.col("id").alias("user_id"), "depth")


def contact_values(users: DataFrame) -> DataFrame:
    """``user_id`` and ``value``, the contacts by which accounts of one owner are known:
    emails without regard to case, the last ten digits of phone numbers, and wallets."""
    digits = F.regexp_replace("phone_clean", "[^0-9]", "")
    values = F.array(
        F.when(F.contains("email", F.lit("@")), F.concat(F.lit("email "), F.lower("email"))),
        F.when(F.length(digits) >= 10, F.concat(F.lit("phone "), F.right(digits, F.lit(10)))),
        F.when(F.col("wallet_address") != "", F.concat(F.lit("wallet "), F.col("wallet_address"))),
    )
    return users.select("user_id", F.explode(F.array_compact(values)).alias("value")).distinct()


def resolve_user_identities(spark: SparkSession, location: str) -> DataFrame:
    """Accounts that belong to one person or business, linked by a shared email, phone or
    wallet, directly or through others.  Each account's ``identity_id`` is the smallest
    user id it is linked to, and ``accounts`` their number.

    The accounts of a value are linked to its smallest one, not to each other, so a phone
    number shared by thousands gives thousands of links."""
    users = staged(spark, location, "raw_users").where("user_id != ''").select("user_id", "email", "phone_clean", "wallet_address")
    values = contact_values(users)
    owners = values.groupBy("value").agg(F.min("user_id").alias("owner"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = values.join(owners, "value").select(F.col("user_id").alias("src"), F.col("owner").alias("dst"))
    identities = connected_components(users.select(F.col("user_id").alias("id")), links)
    return identities.select(F.col("id").alias("user_id"), F.col("component").alias("identity_id"), F.col("size").alias("accounts"))
