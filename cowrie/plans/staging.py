"""Staging models: one ``select`` per raw table, row for row.

Each model trims identifiers, normalizes categories against its source's
vocabulary, and converts amounts, integers and times with that source's rules.
Unconvertible values become NULL (the quarantine audit lists them).  The plans
contain only projections and one filter, so they run inside whole-stage code
generation with no exchange, and Catalyst prunes the columns a consumer does
not select all the way into the Parquet scan.

``extra`` names raw columns to carry through unchanged after the model's own
columns, for jobs that need, say, the landing time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowrie.functions import numbers as N
from cowrie.functions import times as T
from cowrie.functions import vocabularies as V
from cowrie.functions.categories import normalize
from cowrie.functions.text import clean_phone, trim_spaces


def _t(name: str, alias: str | None = None) -> Column:
    return trim_spaces(name).alias(alias or name)


def _extra(extra: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in extra]


def stage_users(raw: DataFrame, as_of: dt.date | str, extra: Sequence[str] = ()) -> DataFrame:
    """Clean user accounts; rows whose trimmed user_id is NULL are dropped,
    blank ids and repeated exports stay.  ``as_of`` fixes the day ages are
    computed on."""
    return raw.where(trim_spaces("user_id").isNotNull()).select(
        _t("user_id"),
        _t("username"),
        _t("email_address", "email"),
        clean_phone("phone").alias("phone_clean"),
        normalize("country", V.COUNTRY).alias("country_norm"),
        normalize("kyc_status", V.KYC_STATUS).alias("kyc_status_norm"),
        normalize("account_type", V.ACCOUNT_TYPE).alias("account_type_norm"),
        normalize("status", V.ACCOUNT_STATUS).alias("status_norm"),
        normalize("tier", V.TIER).alias("tier_norm"),
        _t("referral_code"),
        _t("referred_by"),
        _t("wallet_address"),
        _t("registration_source"),
        T.parse_birth_date("date_of_birth").value.alias("date_of_birth"),
        T.age_years("date_of_birth", as_of).alias("age"),
        T.parse_timestamp("created_at", T.USER_ACTIVITY_SHAPES).value.alias("created_at_ts"),
        T.parse_timestamp("verification_date", T.VERIFICATION_SHAPES).value.alias("verification_date_ts"),
        T.parse_timestamp("last_login", T.USER_ACTIVITY_SHAPES).value.alias("last_login_ts"),
        T.parse_timestamp("updated_at", T.USER_ACTIVITY_SHAPES).value.alias("updated_at_ts"),
        N.int_digits_guarded("total_transactions", "int").value.alias("total_transactions_int"),
        N.amount_last_dot("account_balance").value.alias("account_balance_num"),
        _t("notes"),
        *_extra(extra),
    )


def stage_lightning(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Clean Lightning payments, one row per raw row."""
    return raw.select(
        _t("lightning_id"),
        _t("payment_hash"),
        _t("user_id"),
        normalize("txn_direction", V.DIRECTION).alias("txn_direction_norm"),
        N.int_grouped("amount_sats", "bigint").value.alias("amount_sats_int"),
        N.amount_grouped("amount_btc").value.alias("amount_btc_num"),
        N.int_grouped("fee_sats", "bigint").value.alias("fee_sats_int"),
        normalize("status", V.LIGHTNING_STATUS).alias("status_norm"),
        _t("payment_request"),
        _t("destination"),
        F.col("route_hints"),
        _t("preimage"),
        F.col("memo"),
        T.parse_timestamp("timestamp", T.PAYMENT_SHAPES, iso_fallback=True).value.alias("txn_timestamp"),
        T.parse_timestamp("settled_at", T.PAYMENT_SHAPES, iso_fallback=True).value.alias("settled_at_ts"),
        T.parse_timestamp("expiry", T.PAYMENT_SHAPES, iso_fallback=True).value.alias("expiry_ts"),
        T.parse_timestamp("created", T.PAYMENT_SHAPES, iso_fallback=True).value.alias("created_ts"),
        normalize("is_keysend", V.KEYSEND_FLAG).alias("is_keysend_bool"),
        *_extra(extra),
    )


def stage_onchain(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Clean on-chain transfers, one row per raw row."""
    return raw.select(
        _t("transaction_id"),
        _t("txn_hash"),
        _t("user_id"),
        normalize("txn_type", V.TXN_TYPE).alias("txn_type"),
        N.amount_digits_only("amount").value.alias("amount_num"),
        N.amount_digits_only("usd_value").value.alias("usd_value_num"),
        N.amount_digits_only("fee").value.alias("fee_num"),
        normalize("currency", V.CRYPTO_CURRENCY).alias("currency_norm"),
        _t("from_address"),
        _t("to_address"),
        N.int_empty_as_null("block_number", "bigint").value.alias("block_number"),
        N.int_empty_as_null("confirmations", "int").value.alias("confirmations"),
        normalize("status", V.ONCHAIN_STATUS).alias("status_norm"),
        T.parse_timestamp("created_date", T.ONCHAIN_SHAPES).value.alias("created_at_ts"),
        T.parse_timestamp("completed_date", T.ONCHAIN_SHAPES).value.alias("completed_date_ts"),
        normalize("network", V.NETWORK).alias("network_norm"),
        F.col("notes"),
        *_extra(extra),
    )


def stage_p2p(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Clean peer-to-peer transfers, one row per raw row."""
    return raw.select(
        _t("txn_id"),
        _t("sender_id"),
        _t("receiver_id"),
        N.amount_digits_only("amount").value.alias("amount_num"),
        N.amount_digits_only("exchange_rate").value.alias("exchange_rate_num"),
        N.amount_digits_only("fee").value.alias("fee_num"),
        normalize("currency", V.P2P_CURRENCY).alias("currency_norm"),
        normalize("fee_bearer", V.FEE_BEARER).alias("fee_bearer_norm"),
        normalize("status", V.P2P_STATUS).alias("status_norm"),
        normalize("payment_method", V.PAYMENT_METHOD).alias("payment_method_norm"),
        _t("reference_number"),
        F.col("description"),
        T.parse_timestamp("transaction_date", T.P2P_SHAPES).value.alias("transaction_date_ts"),
        T.parse_timestamp("completed_at", T.P2P_SHAPES).value.alias("completed_at_ts"),
        T.parse_timestamp("cancelled_at", T.P2P_SHAPES).value.alias("cancelled_at_ts"),
        T.parse_timestamp("created_at", T.P2P_SHAPES).value.alias("created_at_ts"),
        normalize("dispute_status", V.DISPUTE_STATUS).alias("dispute_status_norm"),
        *_extra(extra),
    )


def stage_vas(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Clean airtime, data and bill purchases, one row per raw row."""
    return raw.select(
        _t("vas_id"),
        _t("user_id"),
        normalize("service_type", V.SERVICE_TYPE).alias("service_type_norm"),
        normalize("provider", V.PROVIDER).alias("provider_norm"),
        N.amount_strip_letters("amount").value.alias("amount_num"),
        normalize("currency", V.VAS_CURRENCY).alias("currency_norm"),
        _t("product_code"),
        _t("recipient_number"),
        normalize("status", V.VAS_STATUS).alias("status_norm"),
        T.parse_timestamp("transaction_date", T.PAYMENT_SHAPES, iso_fallback=True).value.alias("transaction_date_ts"),
        T.parse_timestamp("completed_date", T.PAYMENT_SHAPES, iso_fallback=True).value.alias("completed_date_ts"),
        N.amount_strip_letters("commission").value.alias("commission_num"),
        _t("external_reference"),
        N.int_empty_as_null("retry_count", "int").value.alias("retry_count_int"),
        F.col("error_message"),
        F.col("api_response"),
        T.parse_timestamp("created_at", T.PAYMENT_SHAPES, iso_fallback=True).value.alias("created_at_ts"),
        *_extra(extra),
    )


STAGERS = {
    "raw_users": stage_users,
    "raw_lightning_txn": stage_lightning,
    "raw_onchain_txn": stage_onchain,
    "raw_p2p_transactions": stage_p2p,
    "raw_vas_transactions": stage_vas,
}

# View names under which the staged models are published.
VIEW_NAMES = {
    "raw_users": "stg_user",
    "raw_lightning_txn": "stg_lightning_txn",
    "raw_onchain_txn": "stg_onchain_txn",
    "raw_p2p_transactions": "stg_p2p_transactions",
    "raw_vas_transactions": "stg_vas_transaction",
}


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a session view that is evaluated on every read."""
    df.createOrReplaceTempView(name)
    return df
