"""Amount and integer rules.

Every rule returns a :class:`Parsed` pair: the converted value and a flag that
says whether the rule tried a conversion at all.  A tried conversion that gives
NULL is a bad source value; the quarantine audit lists those, while the
staging models simply carry the NULL.  All conversions use ``try_cast`` so
results do not depend on ``spark.sql.ansi.enabled``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cowrie.functions.text import col_of, norm, trim_spaces

MONEY = "decimal(38,18)"


@dataclass(frozen=True)
class Parsed:
    value: Column
    attempted: Column

    @property
    def failed(self) -> Column:
        return self.attempted & self.value.isNull()


def amount_digits_only(c: Column | str) -> Parsed:
    """Keep only digits and dots, then read a decimal.  Signs, units, grouping
    commas and exponent letters all vanish ('-42.10' -> 42.10, '1e-5' -> 15,
    '1.234,56' -> 1.23456).  Text with no digits or two dots is bad."""
    c = col_of(c)
    digits = F.regexp_replace(trim_spaces(c), r"[^0-9.]", "")
    return Parsed(digits.try_cast(MONEY), c.isNotNull())


def amount_last_dot(c: Column | str) -> Parsed:
    """As :func:`amount_digits_only`, but every dot except the last is removed
    first, so '1.234.56' reads as 1234.56."""
    c = col_of(c)
    digits = F.regexp_replace(trim_spaces(c), r"[^0-9.]", "")
    one_dot = F.regexp_replace(digits, r"\.(?=.*\.)", "")
    return Parsed(one_dot.try_cast(MONEY), c.isNotNull())


def amount_grouped(c: Column | str) -> Parsed:
    """Trimmed text without grouping commas read as a decimal; the sign and an
    exponent are honoured ('1.588e-03' -> 0.001588)."""
    c = col_of(c)
    return Parsed(F.regexp_replace(trim_spaces(c), ",", "").try_cast(MONEY), c.isNotNull())


def amount_strip_letters(c: Column | str) -> Parsed:
    """lower(trim(x)) without letters a-z, '$' and spaces, read as a decimal.
    Signs and commas survive, so '1,000' and '₦500' are bad values."""
    c = col_of(c)
    return Parsed(F.regexp_replace(norm(c), r"[a-z$ ]", "").try_cast(MONEY), c.isNotNull())


_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"


def int_grouped(c: Column | str, dtype: str = "bigint") -> Parsed:
    """Trimmed text without grouping commas read as an integer; fractions such
    as '123.5' are bad values."""
    c = col_of(c)
    text = F.regexp_replace(trim_spaces(c), ",", "")
    value = F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast(dtype))
    return Parsed(value, c.isNotNull())


def int_empty_as_null(c: Column | str, dtype: str) -> Parsed:
    """The empty string is NULL; other text is read as an integer, with
    surrounding spaces allowed.  Text that is not an integer in range is bad."""
    c = col_of(c)
    value = F.when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast(dtype))
    return Parsed(value, c.isNotNull() & (c != F.lit("")))


def int_digits_guarded(c: Column | str, dtype: str = "int") -> Parsed:
    """Only untrimmed all-digit text is read; anything else is NULL by design.
    An all-digit value out of range is bad."""
    c = col_of(c)
    guard = c.rlike(r"^[0-9]+\z")
    return Parsed(F.when(guard, c.try_cast(dtype)), guard)
