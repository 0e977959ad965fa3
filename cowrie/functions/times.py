"""Timestamp and date rules.

A raw time column is tested against a list of anchored textual shapes,
without trimming; the first shape that matches picks the conversion.  Each
source system has its own list.  Results are ``timestamp_ntz`` holding UTC
wall-clock time, built without the session time zone, so the same text gives
the same value under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cowrie.functions.numbers import Parsed
from cowrie.functions.text import col_of, trim_spaces

# Anchored shapes of whole raw values.  '\z' is the true end of text ('$'
# would also match before a final newline).
EPOCH = r"^[0-9]+\z"
DMY_SEC = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DMY_MIN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}\z"
DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_SEC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Any ISO date or date-time: 'T' or space, optional seconds and fraction,
# optional trailing 'Z' or numeric offset (which is ignored).
ISO_ANY = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?( ?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?)?\z"
)
AGE = r"^[0-9]{1,2}\z"

# Latest second a timestamp can hold in the output (9999-12-31 23:59:59).
_MAX_EPOCH_SECONDS = 253402300799


def from_epoch_seconds(c: Column) -> Column:
    """All-digit text as seconds since 1970-01-01 UTC; values past year 9999
    are bad."""
    secs = c.try_cast("decimal(38,0)")
    in_range = secs <= F.lit(_MAX_EPOCH_SECONDS)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(in_range, F.timestamp_add("SECOND", secs.cast("bigint"), epoch))


def from_day_first(c: Column) -> Column:
    """'DD/MM/YYYY ...' or 'DD-MM-YYYY ...' reordered to ISO and read;
    impossible dates give NULL."""
    iso = F.regexp_replace(c, r"^([0-9]{2})[-/]([0-9]{2})[-/]([0-9]{4})", "$3-$2-$1")
    return iso.try_cast("timestamp_ntz")


def from_iso(c: Column) -> Column:
    """ISO text with any zone suffix dropped, read as wall-clock time."""
    wall = F.regexp_replace(
        c, r"([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?) ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z", "$1"
    )
    return wall.try_cast("timestamp_ntz")


_CONVERTERS = {
    "epoch": (EPOCH, from_epoch_seconds),
    "dmy_sec": (DMY_SEC, from_day_first),
    "dmy_min": (DMY_MIN, from_day_first),
    "iso_sec": (ISO_SEC, from_iso),
    "iso_z": (ISO_Z, from_iso),
    "iso_date": (ISO_DATE, from_iso),
}

# Shape lists of each source system.
USER_ACTIVITY_SHAPES = ("epoch", "dmy_sec", "iso_sec", "iso_z")
VERIFICATION_SHAPES = ("epoch", "iso_sec", "iso_date")
PAYMENT_SHAPES = ("epoch", "dmy_min")
ONCHAIN_SHAPES = ("iso_sec", "dmy_sec")
P2P_SHAPES = ("dmy_min",)


def parse_timestamp(c: Column | str, shapes: tuple[str, ...], iso_fallback: bool = False) -> Parsed:
    """Convert by the first matching shape.  Without ``iso_fallback`` any other
    text is NULL by design; with it, other text is trimmed and read as an ISO
    date or date-time, and text that is not one is a bad value."""
    c = col_of(c)
    expr = None
    matched = None
    for shape in shapes:
        pattern, convert = _CONVERTERS[shape]
        cond = c.rlike(pattern)
        expr = F.when(cond, convert(c)) if expr is None else expr.when(cond, convert(c))
        matched = cond if matched is None else (matched | cond)
    if iso_fallback:
        trimmed = trim_spaces(c)
        fallback = F.when(trimmed.rlike(ISO_ANY), from_iso(trimmed))
        return Parsed(expr.otherwise(fallback), c.isNotNull())
    return Parsed(expr, F.coalesce(matched, F.lit(False)))


def parse_birth_date(c: Column | str) -> Parsed:
    """'DD/MM/YYYY' or 'YYYY-MM-DD' as a date; an age (one or two digits) or any
    other text gives NULL by design."""
    c = col_of(c)
    day_first = c.rlike(DMY_DATE)
    iso = c.rlike(ISO_DATE)
    reordered = F.regexp_replace(c, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$2-$1")
    value = F.when(day_first, reordered.try_cast("date")).when(iso, c.try_cast("date"))
    return Parsed(value, F.coalesce(day_first | iso, F.lit(False)))


def _ymd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_years(raw_birth: Column | str, as_of: dt.date | str) -> Column:
    """Age from the raw birth field: one or two digits are the age itself; a
    birth date gives completed years on ``as_of``; anything else is NULL.

    Completed years are (yyyymmdd(as_of) - yyyymmdd(birth)) div 10000, which
    handles 29 February without consulting a time zone."""
    raw_birth = col_of(raw_birth)
    as_of_date = F.lit(str(as_of)).cast("date")
    birth = parse_birth_date(raw_birth).value
    years = ((_ymd(as_of_date) - _ymd(birth)) / 10000).cast("int")
    return F.when(raw_birth.rlike(AGE), raw_birth.try_cast("int")).otherwise(years)


def timestamp_shape(c: Column | str) -> Column:
    """Name the textual shape of a raw time value, decided on the whole
    untrimmed text, for profiling."""
    c = col_of(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == F.lit(""), F.lit("empty"))
        .when(c.rlike(EPOCH), F.lit("epoch"))
        .when(c.rlike(DMY_SEC), F.lit("dmy_sec"))
        .when(c.rlike(DMY_MIN), F.lit("dmy_min"))
        .when(c.rlike(DMY_DATE), F.lit("dmy_date"))
        .when(c.rlike(ISO_SEC), F.lit("iso_sec"))
        .when(c.rlike(ISO_Z), F.lit("iso_z"))
        .when(c.rlike(ISO_DATE), F.lit("iso_date"))
        .when(trim_spaces(c).rlike(ISO_ANY), F.lit("iso_other"))
        .otherwise(F.lit("other"))
    )
