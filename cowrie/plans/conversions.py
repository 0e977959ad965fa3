"""The conversion rule of every raw column that isn't kept as text, and the values
that stop a strict load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowrie.functions import numbers as N
from cowrie.functions import times as T
from cowrie.functions.text import trim_spaces
from cowrie.sources.schemas import ROW_KEY


def time_rules() -> dict[str, tuple[tuple[str, N.Parsed], ...]]:
    """Every raw time or date column with the rule that stages it."""
    users = {
        "date_of_birth": T.parse_birth_date("date_of_birth"),
        "created_at": T.parse_timestamp("created_at", T.USER_ACTIVITY_SHAPES),
        "verification_date": T.parse_timestamp("verification_date", T.VERIFICATION_SHAPES),
        "last_login": T.parse_timestamp("last_login", T.USER_ACTIVITY_SHAPES),
        "updated_at": T.parse_timestamp("updated_at", T.USER_ACTIVITY_SHAPES),
    }

    def payment(c: str) -> N.Parsed:
        return T.parse_timestamp(c, T.PAYMENT_SHAPES, iso_fallback=True)

    return {
        "raw_users": tuple(users.items()),
        "raw_lightning_txn": tuple((c, payment(c)) for c in ("timestamp", "settled_at", "expiry", "created")),
        "raw_onchain_txn": tuple(
            (c, T.parse_timestamp(c, T.ONCHAIN_SHAPES)) for c in ("created_date", "completed_date")
        ),
        "raw_p2p_transactions": tuple(
            (c, T.parse_timestamp(c, T.P2P_SHAPES))
            for c in ("transaction_date", "completed_at", "cancelled_at", "created_at")
        ),
        "raw_vas_transactions": tuple(
            (c, payment(c)) for c in ("transaction_date", "completed_date", "created_at")
        ),
    }


def conversion_rules() -> dict[str, tuple[tuple[str, N.Parsed], ...]]:
    """Every raw column converted by a numeric, integer or time rule."""
    times = time_rules()
    return {
        "raw_users": times["raw_users"]
        + (
            ("total_transactions", N.int_digits_guarded("total_transactions", "int")),
            ("account_balance", N.amount_last_dot("account_balance")),
        ),
        "raw_lightning_txn": (
            ("amount_sats", N.int_grouped("amount_sats", "bigint")),
            ("amount_btc", N.amount_grouped("amount_btc")),
            ("fee_sats", N.int_grouped("fee_sats", "bigint")),
        )
        + times["raw_lightning_txn"],
        "raw_onchain_txn": (
            ("amount", N.amount_digits_only("amount")),
            ("usd_value", N.amount_digits_only("usd_value")),
            ("fee", N.amount_digits_only("fee")),
            ("block_number", N.int_empty_as_null("block_number", "bigint")),
            ("confirmations", N.int_empty_as_null("confirmations", "int")),
        )
        + times["raw_onchain_txn"],
        "raw_p2p_transactions": (
            ("amount", N.amount_digits_only("amount")),
            ("exchange_rate", N.amount_digits_only("exchange_rate")),
            ("fee", N.amount_digits_only("fee")),
        )
        + times["raw_p2p_transactions"],
        "raw_vas_transactions": (
            ("amount", N.amount_strip_letters("amount")),
            ("commission", N.amount_strip_letters("commission")),
            ("retry_count", N.int_empty_as_null("retry_count", "int")),
        )
        + times["raw_vas_transactions"],
    }


#: Converted raw columns that no star table keeps.
DROPPED_COLUMNS = {
    "raw_users": ("total_transactions", "account_balance"),
    "raw_p2p_transactions": ("exchange_rate", "transaction_date", "cancelled_at"),
}


class BadValueError(ValueError):
    """Values that can't be converted stopped the load of a table."""

    def __init__(self, table: str, column: str, value: str, rows: int):
        super().__init__(f"{table} not loaded: {rows} raw rows hold values that can't be converted, such as {value!r} in {column}")
        self.table, self.column, self.value, self.rows = table, column, value, rows


def assert_convertible(raw: DataFrame, source: str, table: str) -> None:
    """Raise :class:`BadValueError` if a value of raw table ``source`` that the star's
    ``table`` keeps can't be converted.  Users without an id are never loaded, so
    theirs don't count.  One aggregate over the raw rows."""
    if source == "raw_users":
        raw = raw.where(trim_spaces(ROW_KEY[source]).isNotNull())
    kept = [(column, rule) for column, rule in conversion_rules()[source] if column not in DROPPED_COLUMNS.get(source, ())]
    failures = (F.when(rule.failed, F.struct(F.lit(column).alias("column"), F.col(column).alias("value"))) for column, rule in kept)
    found = raw.select(F.coalesce(*failures).alias("bad")).agg(F.count("bad").alias("rows"), F.min("bad").alias("example")).first()
    if found["rows"]:
        raise BadValueError(table, found["example"]["column"], found["example"]["value"], found["rows"])
