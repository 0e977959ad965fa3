"""Declared schemas of the five raw landing tables.

Every business column is text exactly as the operational systems export it;
types are never inferred (inference would strip the leading zero of a phone
number).  ``ingested_at`` is the loader's landing time.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

LOADER_COLUMN = "ingested_at"

RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_users": (
        "user_id", "username", "email_address", "phone", "country", "kyc_status",
        "account_type", "status", "tier", "referral_code", "referred_by",
        "wallet_address", "registration_source", "date_of_birth", "created_at",
        "verification_date", "last_login", "updated_at", "total_transactions",
        "account_balance", "notes",
    ),
    "raw_lightning_txn": (
        "lightning_id", "payment_hash", "user_id", "txn_direction", "amount_sats",
        "amount_btc", "fee_sats", "status", "payment_request", "destination",
        "route_hints", "preimage", "memo", "timestamp", "settled_at", "expiry",
        "created", "is_keysend",
    ),
    "raw_onchain_txn": (
        "transaction_id", "txn_hash", "user_id", "txn_type", "amount", "usd_value",
        "fee", "currency", "from_address", "to_address", "block_number",
        "confirmations", "status", "created_date", "completed_date", "network",
        "notes",
    ),
    "raw_p2p_transactions": (
        "txn_id", "sender_id", "receiver_id", "amount", "exchange_rate", "fee",
        "currency", "fee_bearer", "status", "payment_method", "reference_number",
        "description", "transaction_date", "completed_at", "cancelled_at",
        "created_at", "dispute_status",
    ),
    "raw_vas_transactions": (
        "vas_id", "user_id", "service_type", "provider", "amount", "currency",
        "product_code", "recipient_number", "status", "transaction_date",
        "completed_date", "commission", "external_reference", "retry_count",
        "error_message", "api_response", "created_at",
    ),
}

# The trimmed first column identifies a raw row in audits.
ROW_KEY = {name: cols[0] for name, cols in RAW_COLUMNS.items()}

RAW_TABLES = tuple(RAW_COLUMNS)


def raw_schema(name: str, with_loader_column: bool = True) -> StructType:
    fields = [StructField(c, StringType(), True) for c in RAW_COLUMNS[name]]
    if with_loader_column:
        fields.append(StructField(LOADER_COLUMN, TimestampNTZType(), True))
    return StructType(fields)
