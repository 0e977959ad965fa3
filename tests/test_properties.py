"""Property tests: generated raw text through the Spark rules agrees with
plain-Python versions of the same rules, and results do not depend on how
the input is partitioned."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cowrie.functions import numbers as N
from cowrie.functions import times as T
from cowrie.plans.staging import stage_lightning
from cowrie.sources.raw import read_source

MONEY_TEXT = st.text(alphabet="0123456789.,-+e$ kNGnaira₦", max_size=12)
INT_TEXT = st.text(alphabet="0123456789, .-+", max_size=12)


def to_money(text: str):
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip()):
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if abs(value) >= Decimal(10) ** 20:
        return None
    return value.quantize(Decimal("1e-18"))


def digits_only(text):
    return None if text is None else to_money(re.sub(r"[^0-9.]", "", text.strip(" ")))


def strip_letters(text):
    return None if text is None else to_money(re.sub(r"[a-z$ ]", "", text.strip(" ").lower()))


def grouped_int(text):
    if text is None:
        return None
    t = text.strip(" ").replace(",", "")
    if not re.fullmatch(r"\s*[+-]?\d+\s*", t):
        return None
    value = int(t.strip())
    return value if -(2**63) <= value < 2**63 else None


def run(spark, values, rule):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.out for r in df.select("i", rule(F.col("s")).alias("out")).orderBy("i").collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), MONEY_TEXT), min_size=50, max_size=200))
def test_amount_rules_match_python(spark, values):
    assert run(spark, values, lambda c: N.amount_digits_only(c).value) == [digits_only(v) for v in values]
    assert run(spark, values, lambda c: N.amount_strip_letters(c).value) == [strip_letters(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), INT_TEXT), min_size=50, max_size=200))
def test_grouped_integers_match_python(spark, values):
    assert run(spark, values, lambda c: N.int_grouped(c, "bigint").value) == [grouped_int(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=253402300799), min_size=20, max_size=100))
def test_epoch_seconds_round_trip(spark, seconds):
    values = [str(s) for s in seconds]
    got = run(spark, values, lambda c: T.parse_timestamp(c, T.PAYMENT_SHAPES).value)
    assert got == [dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s) for s in seconds]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)), min_size=20, max_size=100))
def test_day_first_round_trip(spark, moments):
    values = [m.strftime("%d-%m-%Y %H:%M") for m in moments]
    got = run(spark, values, lambda c: T.parse_timestamp(c, T.P2P_SHAPES).value)
    assert got == [m.replace(second=0, microsecond=0) for m in moments]


def test_staging_ignores_partitioning(spark, sf_small):
    raw = read_source(spark, sf_small, "raw_lightning_txn")
    a = stage_lightning(raw)
    b = stage_lightning(raw.repartition(7, "status"))
    assert a.count() == raw.count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_staging_ignores_time_zone_and_ansi_mode(spark, sf_small):
    from cowrie.plans.staging import stage_users, stage_vas

    def snapshot():
        users = stage_users(read_source(spark, sf_small, "raw_users"), "2025-01-01").collect()
        vas = stage_vas(read_source(spark, sf_small, "raw_vas_transactions")).collect()
        return sorted(map(repr, users)), sorted(map(repr, vas))

    baseline = snapshot()
    previous = (spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert snapshot() == baseline
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous[0])
        spark.conf.set("spark.sql.ansi.enabled", previous[1])


def python_title(text):
    if text is None:
        return None
    runs = re.findall(r"[^\W_]+|[\W_]+", text.strip(" "))
    return "".join(r[0].upper() + r[1:].lower() if r[0].isalnum() else r for r in runs)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abcXYZ9 -'_.éÔ", max_size=14)), min_size=30, max_size=120))
def test_title_case_matches_python(spark, values):
    from cowrie.functions.text import title_case

    assert run(spark, values, title_case) == [python_title(v) for v in values]


def python_iso(text):
    t = text.strip(" ")
    m = re.fullmatch(
        r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(?: ?(?:Z|[+-]\d{2}(?::?\d{2})?))?)?", t
    )
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        micros = int((frac or "0")[:6].ljust(6, "0"))
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros)
    except ValueError:
        return None


ISO_PARTS = st.tuples(
    st.integers(1000, 2999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24), st.integers(0, 60),
    st.sampled_from(["", ":07", ":59", ":30.5", ":01.123456"]), st.sampled_from(["", "Z", "+01:00", "-0530", " Z"]),
    st.sampled_from([" ", "T"]), st.sampled_from(["", " ", "  "]), st.booleans(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(ISO_PARTS, min_size=30, max_size=120))
def test_iso_fallback_matches_python(spark, parts):
    values = []
    for y, mo, d, h, mi, sec, zone, sep, pad, date_only in parts:
        body = f"{y:04d}-{mo:02d}-{d:02d}" if date_only else f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}{sec}{zone}"
        values.append(f"{pad}{body}{pad}")
    got = run(spark, values, lambda c: T.parse_timestamp(c, T.PAYMENT_SHAPES, iso_fallback=True).value)
    assert got == [python_iso(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(*[st.one_of(st.none(), st.sampled_from(["", "a", "b", "\x01", "a\x01"]))] * 3), min_size=1, max_size=80))
def test_drop_exact_repeats_matches_pandas(spark, rows):
    import pandas as pd

    from cowrie.operators.dedup import drop_exact_repeats

    df = spark.createDataFrame(rows, "p string, q string, r string")
    got = sorted(repr(tuple(r)) for r in drop_exact_repeats(df).collect())
    want = sorted(repr(tuple(None if pd.isna(v) else v for v in r)) for r in pd.DataFrame(rows).drop_duplicates().itertuples(index=False))
    assert got == want


KEYED_ROWS = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from("abcde")), st.integers(0, 5)), max_size=30)


@settings(max_examples=8, deadline=None)
@given(KEYED_ROWS, KEYED_ROWS)
def test_upsert_matches_python(spark, target_rows, batch_rows):
    from cowrie.operators.incremental import upsert

    schema = "k string, c int"
    target = spark.createDataFrame(target_rows, schema)
    batch = spark.createDataFrame(batch_rows, schema)
    batch_keys = {k for k, _ in batch_rows if k is not None}
    want = sorted(repr(r) for r in [r for r in target_rows if r[0] is None or r[0] not in batch_keys] + list(batch_rows))
    got = sorted(repr(tuple(r)) for r in upsert(target, batch, "k").collect())
    assert got == want
