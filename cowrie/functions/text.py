"""Text cleaning: space trimming, phone digits and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing ASCII spaces only; tabs and newlines stay."""
    return F.trim(col_of(c))


def norm(c: Column | str) -> Column:
    """The comparison form used by every synonym list: lower(trim(x))."""
    return F.lower(trim_spaces(c))


def clean_phone(c: Column | str) -> Column:
    """Trimmed phone text keeping only digits and every '+' sign."""
    return F.regexp_replace(trim_spaces(c), r"[^0-9+]", "")


def title_case(c: Column | str) -> Column:
    """Capitalize the first character of every run of letters and digits and
    lower the rest ('guinea-bissau' -> 'Guinea-Bissau', '9MOBILE' -> '9mobile').

    Spark's ``initcap`` only treats spaces as word breaks, so a space is
    inserted after every other non-alphanumeric character, ``initcap`` runs,
    and the inserted spaces are removed again.  All three steps are built-in
    string functions that stay inside whole-stage code generation.
    """
    spaced = F.regexp_replace(trim_spaces(c), r"([^\p{L}\p{N}])", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"([^\p{L}\p{N}]) ", "$1")
