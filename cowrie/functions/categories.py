"""Category normalization against a synonym vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cowrie.functions.text import col_of, norm, title_case, trim_spaces
from cowrie.functions.vocabularies import Vocabulary


def _fallback(c: Column, kind: str) -> Column:
    if kind == "lower":
        return norm(c)
    if kind == "upper":
        return F.upper(trim_spaces(c))
    if kind == "title":
        return title_case(c)
    if kind == "null":
        return F.lit(None)
    raise ValueError(f"unknown fallback {kind!r}")


def normalize(c: Column | str, vocabulary: Vocabulary) -> Column:
    """Map a raw category to its canonical value; unknown values take the
    vocabulary's fallback and NULL stays NULL.

    A synonym that equals its canonical value under the ``lower`` fallback is
    left to the fallback, so the CASE chain only holds arms that change the
    value; Catalyst then folds single-item lists into equality tests.
    """
    c = col_of(c)
    n = norm(c)
    expr = None
    for canonical, inputs in vocabulary.synonyms:
        arms = [s for s in inputs if not (vocabulary.fallback == "lower" and s == canonical)]
        if not arms:
            continue
        cond = n.isin(*arms)
        value = F.lit(canonical)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fallback = _fallback(c, vocabulary.fallback)
    if vocabulary.fallback == "null":
        return expr if expr is not None else F.lit(None)
    return fallback if expr is None else expr.otherwise(fallback)


def is_unmapped(c: Column | str, vocabulary: Vocabulary) -> Column:
    """True when a non-NULL raw value matched no synonym of the vocabulary, so
    its normalized value came from the fallback."""
    c = col_of(c)
    return c.isNotNull() & ~norm(c).isin(*vocabulary.known_inputs)
