"""Edge vectors of every cleaning rule, derived by hand from the rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cowrie.functions import numbers as N
from cowrie.functions import times as T
from cowrie.functions import vocabularies as V
from cowrie.functions.categories import is_unmapped, normalize
from cowrie.functions.text import clean_phone, title_case, trim_spaces


def evaluate(spark, values, expr_fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", expr_fn(F.col("s")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def test_trim_keeps_tabs_and_case(spark):
    assert evaluate(spark, [" Ada@Example.COM ", "\tAda "], trim_spaces) == ["Ada@Example.COM", "\tAda"]


def test_phone_keeps_digits_and_plus(spark):
    got = evaluate(spark, ["+234 (800) 000-0001", "1+2", "n/a", None], clean_phone)
    assert got == ["+2348000000001", "1+2", "", None]


def test_title_case_per_letter_digit_run(spark):
    got = evaluate(spark, ["guinea-bissau", "USA", "côte d'ivoire", "9MOBILE", " ikeja electric ", "(abc)def  x"], title_case)
    assert got == ["Guinea-Bissau", "Usa", "Côte D'Ivoire", "9mobile", "Ikeja Electric", "(Abc)Def  X"]


@pytest.mark.parametrize(
    "vocab, values, expected",
    [
        (V.COUNTRY, [" NG ", "nigeria", "guinea-bissau", "USA", None], ["Nigeria", "Nigeria", "Guinea-Bissau", "Usa", None]),
        (V.KYC_STATUS, ["Not Verified", "YES", " 1 ", "FALSE", "Pending "], ["unverified", "yes", "verified", "unverified", "pending"]),
        (V.ACCOUNT_TYPE, ["INDIVIDUAL ", " Merchant"], ["individual", "merchant"]),
        (V.ACCOUNT_STATUS, ["TRUE", "0", "Suspended ", "closed"], ["active", "inactive", "suspended", "closed"]),
        (V.TIER, ["Basic", "Tier 3", "Tier 4", "2", "PREMIUM"], ["tier1", "tier3", "tier 4", "tier2", "premium"]),
        (V.DIRECTION, ["IN", " Outbound", "internal", ""], ["inbound", "outbound", "internal", ""]),
        (V.LIGHTNING_STATUS, ["SUCCESS", "0", "error", "expired"], ["settled", "failed", "failed", "expired"]),
        (V.ONCHAIN_STATUS, ["SUCCESS", "0", "confirming"], ["completed", "failed", "confirming"]),
        (V.P2P_STATUS, ["SUCCESS", "0", "FAILED", "1", "reversed"], ["success", "cancelled", "cancelled", "completed", "reversed"]),
        (V.VAS_STATUS, ["SUCCESS", "0", "error", "reversed"], ["success", "failed", "failed", "reversed"]),
        (V.P2P_CURRENCY, ["naira", "usd", "usdt", "Naira "], ["NGN", "USD", "USDT", "NGN"]),
        (V.VAS_CURRENCY, ["naira", "ngn", ""], ["NAIRA", "NGN", ""]),
        (V.CRYPTO_CURRENCY, ["Bitcoin ", "ethereum", "usdt"], ["BTC", "ETH", "USDT"]),
        (V.NETWORK, ["BITCOIN", "erc20"], ["mainnet", "erc20"]),
        (V.PAYMENT_METHOD, ["Bank ", "card"], ["bank_transfer", "card"]),
        (V.FEE_BEARER, ["RECEIVER ", "both"], ["receiver", "both"]),
        (V.DISPUTE_STATUS, ["", "NULL", "None", None, "Raised ", "escalated"], ["none", "none", "none", None, "raised", "escalated"]),
        (V.SERVICE_TYPE, ["AIRTIME ", "electricity"], ["airtime", "electricity"]),
        (V.PROVIDER, ["dstv", "GLO", "9MOBILE", " Mtn", "ikeja electric"], ["DSTV", "Glo", "9mobile", "MTN", "Ikeja Electric"]),
        (V.KEYSEND_FLAG, [" Yes ", "0", "y", "t", "", None], [True, False, None, None, None, None]),
    ],
)
def test_vocabularies(spark, vocab, values, expected):
    assert evaluate(spark, values, lambda c: normalize(c, vocab)) == expected


def test_unmapped_flags_fallback_values_only(spark):
    got = evaluate(spark, ["Ghana", "NG", None, "Nigeria"], lambda c: is_unmapped(c, V.COUNTRY))
    assert got == [True, False, False, False]


AMOUNT_VECTORS = [
    # input, digits-only, last-dot, grouped, strip-letters
    ("0.00012345", "0.00012345", "0.00012345", "0.00012345", "0.00012345"),
    ("1,250.50", "1250.5", "1250.5", "1250.5", None),
    ("$1,250.50", "1250.5", "1250.5", None, None),
    ("₦5000", "5000", "5000", None, None),
    ("NGN 500", "500", "500", None, "500"),
    ("0.005 BTC", "0.005", "0.005", None, "0.005"),
    ("-42.10", "42.1", "42.1", "-42.1", "-42.1"),
    ("1e-5", "15", "15", "0.00001", None),
    ("1.234.56", None, "1234.56", None, None),
    ("1.234,56", "1.23456", "1.23456", "1.23456", None),
    ("5k", "5", "5", None, "5"),
    ("N/A", None, None, None, None),
    ("", None, None, None, None),
    (None, None, None, None, None),
]


@pytest.mark.parametrize(
    "rule, column",
    [(N.amount_digits_only, 1), (N.amount_last_dot, 2), (N.amount_grouped, 3), (N.amount_strip_letters, 4)],
)
def test_amount_rules(spark, rule, column):
    inputs = [v[0] for v in AMOUNT_VECTORS]
    expected = [None if v[column] is None else Decimal(v[column]) for v in AMOUNT_VECTORS]
    got = evaluate(spark, inputs, lambda c: rule(c).value)
    assert [None if g is None else g.normalize() for g in got] == [None if e is None else e.normalize() for e in expected]


def test_bad_amounts_are_flagged(spark):
    got = evaluate(spark, ["N/A", "", "12", None], lambda c: N.amount_digits_only(c).failed)
    assert got == [True, True, False, False]


INTEGER_VECTORS = [
    # input, grouped bigint, empty-as-null int, digits-guarded int
    ("12", 12, 12, 12),
    (" 12 ", 12, 12, None),
    ("-3", -3, -3, None),
    ("1,000", 1000, None, None),
    ("1.5", None, None, None),
    ("3000000000", 3000000000, None, None),
    ("", None, None, None),
    (" ", None, None, None),
    (None, None, None, None),
]


def test_integer_rules(spark):
    inputs = [v[0] for v in INTEGER_VECTORS]
    assert evaluate(spark, inputs, lambda c: N.int_grouped(c, "bigint").value) == [v[1] for v in INTEGER_VECTORS]
    assert evaluate(spark, inputs, lambda c: N.int_empty_as_null(c, "int").value) == [v[2] for v in INTEGER_VECTORS]
    assert evaluate(spark, inputs, lambda c: N.int_digits_guarded(c, "int").value) == [v[3] for v in INTEGER_VECTORS]


def test_integer_failures(spark):
    inputs = ["", " ", "two", "12", None]
    assert evaluate(spark, inputs, lambda c: N.int_empty_as_null(c, "int").failed) == [False, True, True, False, False]
    assert evaluate(spark, ["many", "99999999999", "7"], lambda c: N.int_digits_guarded(c, "int").failed) == [False, True, False]


TS = dt.datetime(2024, 3, 5, 14, 30)
MIDNIGHT = dt.datetime(2024, 3, 5)
EPOCH_DATE = dt.datetime(1970, 8, 23, 6, 18, 25)
TIME_VECTORS = [
    # input, user activity, verification, payment (with ISO fallback), on-chain, P2P
    ("1709649000", TS, TS, TS, None, None),
    ("05/03/2024 14:30:00", TS, None, None, TS, None),
    ("05-03-2024 14:30", None, None, TS, None, TS),
    ("2024-03-05 14:30:00", TS, TS, TS, TS, None),
    (" 2024-03-05 14:30:00", None, None, TS, None, None),
    ("2024-03-05T14:30:00Z", TS, None, TS, None, None),
    ("2024-03-05T14:30:00+01:00", None, None, TS, None, None),
    ("2024-03-05", None, MIDNIGHT, MIDNIGHT, None, None),
    ("20240305", EPOCH_DATE, EPOCH_DATE, EPOCH_DATE, None, None),
    ("31/02/2024 10:00:00", None, None, None, None, None),
    ("31-02-2024 10:00", None, None, None, None, None),
    ("2024-03", None, None, None, None, None),
    ("unknown", None, None, None, None, None),
    ("", None, None, None, None, None),
    (None, None, None, None, None, None),
]


@pytest.mark.parametrize(
    "shapes, fallback, column",
    [
        (T.USER_ACTIVITY_SHAPES, False, 1),
        (T.VERIFICATION_SHAPES, False, 2),
        (T.PAYMENT_SHAPES, True, 3),
        (T.ONCHAIN_SHAPES, False, 4),
        (T.P2P_SHAPES, False, 5),
    ],
)
def test_timestamp_rules(spark, shapes, fallback, column):
    inputs = [v[0] for v in TIME_VECTORS]
    got = evaluate(spark, inputs, lambda c: T.parse_timestamp(c, shapes, iso_fallback=fallback).value)
    assert got == [v[column] for v in TIME_VECTORS]


def test_timestamp_failures_follow_the_rule(spark):
    inputs = ["31/02/2024 10:00:00", "2024-03-05T14:30:00+01:00", "unknown", "", None, "99999999999999"]
    user = evaluate(spark, inputs, lambda c: T.parse_timestamp(c, T.USER_ACTIVITY_SHAPES).failed)
    payment = evaluate(spark, inputs, lambda c: T.parse_timestamp(c, T.PAYMENT_SHAPES, iso_fallback=True).failed)
    assert user == [True, False, False, False, False, True]
    assert payment == [True, False, True, True, False, True]


def test_timestamps_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = evaluate(spark, ["1709649000", "05-03-2024 14:30", "2024-03-05T14:30:00Z"],
                       lambda c: T.parse_timestamp(c, T.PAYMENT_SHAPES, iso_fallback=True).value)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [TS, TS, TS]


def test_birth_date_and_age(spark):
    inputs = ["34", "100", "15/06/1990", "1990-02-28", "2000-02-29", "15-06-1990", "06/15/1990", "", None]
    dob = evaluate(spark, inputs, lambda c: T.parse_birth_date(c).value)
    age = evaluate(spark, inputs, lambda c: T.age_years(c, "2023-02-28"))
    assert dob == [None, None, dt.date(1990, 6, 15), dt.date(1990, 2, 28), dt.date(2000, 2, 29), None, None, None, None]
    assert age == [34, None, 32, 33, 22, None, None, None, None]


def test_timestamp_shapes(spark):
    inputs = ["1709649000", "05/03/2024 14:30:00", "05-03-2024 14:30", "05/03/2024", "2024-03-05 14:30:00",
              "2024-03-05T14:30:00Z", "2024-03-05", "2024-03-05T14:30:00+01:00", " 2024-03-05 14:30:00", "", None, "N/A"]
    assert evaluate(spark, inputs, T.timestamp_shape) == [
        "epoch", "dmy_sec", "dmy_min", "dmy_date", "iso_sec", "iso_z", "iso_date", "iso_other", "iso_other",
        "empty", "null", "other",
    ]
