"""User dimension: the current rebuild, a keep-latest variant and SCD2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowrie.operators.dedup import latest_per_key

# Dimension column <- staged column, in output order.
DIMENSION_COLUMNS = {
    "user_id": "user_id",
    "username": "username",
    "email": "email",
    "phone": "phone_clean",
    "date_of_birth": "date_of_birth",
    "country": "country_norm",
    "kyc_status": "kyc_status_norm",
    "account_type": "account_type_norm",
    "account_status": "status_norm",
    "tier": "tier_norm",
    "registration_source": "registration_source",
    "created_at": "created_at_ts",
    "last_login": "last_login_ts",
    "verification_date": "verification_date_ts",
    "updated_at": "updated_at_ts",
}

# Attributes whose change opens a new history version.
TRACKED_COLUMNS = {
    "username": "username",
    "email": "email",
    "phone": "phone_clean",
    "country": "country_norm",
    "kyc_status": "kyc_status_norm",
    "account_type": "account_type_norm",
    "account_status": "status_norm",
    "tier": "tier_norm",
}


def user_dimension(staged_users: DataFrame) -> DataFrame:
    """Fifteen current attributes per staged user row.  Nothing is
    deduplicated: an id exported twice gives two dimension rows, and every
    fact join multiplies accordingly."""
    return staged_users.select(*[F.col(src).alias(out) for out, src in DIMENSION_COLUMNS.items()])


def latest_user_dimension(staged_users: DataFrame) -> DataFrame:
    """One row per user id: the export with the greatest ``updated_at_ts``
    (NULL lowest), then the greatest landing time.  ``staged_users`` must carry
    ``ingested_at``."""
    latest = latest_per_key(
        staged_users, "user_id", [F.col("updated_at_ts"), F.col("ingested_at")], keep_null_keys=False
    )
    return user_dimension(latest)


def user_history(staged_users: DataFrame) -> DataFrame:
    """Slowly changing (type 2) history of the tracked attributes.

    Per user, exports are ordered by ``updated_at_ts``; among exports with the
    same id and update time the last landed wins.  Consecutive versions with
    equal tracked values merge.  Each version is valid from its update time
    to the next version's, the last one open-ended and current.

    The window partitions by user id after the per-(user, time) reduction,
    so its partitions hold one row per distinct update of one user."""
    tracked = [F.col(src).alias(out) for out, src in TRACKED_COLUMNS.items()]
    rows = staged_users.where(F.col("updated_at_ts").isNotNull()).select(
        "user_id", F.col("updated_at_ts").alias("valid_from"), "ingested_at", *tracked
    )
    per_time = (
        rows.groupBy("user_id", "valid_from")
        .agg(
            F.max_by(
                F.struct(*TRACKED_COLUMNS), F.struct(F.col("ingested_at"), F.struct(*TRACKED_COLUMNS))
            ).alias("v")
        )
        .select("user_id", "valid_from", "v.*")
    )
    by_time = Window.partitionBy("user_id").orderBy("valid_from")
    previous = F.lag(F.struct(*TRACKED_COLUMNS)).over(by_time)
    changes = per_time.withColumn("_prev", previous).where(
        F.col("_prev").isNull() | ~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("_prev"))
    )
    return changes.select(
        "user_id",
        *TRACKED_COLUMNS,
        "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
