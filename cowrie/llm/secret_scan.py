"""Secret scanning with a trigram inverted index.

Searching every text for every rule is slow, and most rules can only match where
certain letters occur.  So each rule's regular expression is turned into a
Boolean query over trigrams: some branch must have all of its trigrams in the
text.  An inverted index lists the documents of each trigram that any rule asks
for.  Intersecting its postings leaves few candidates for each rule, and only
these are searched with the expression itself.  A rule without mandatory
trigrams, such as a run of hexadecimal digits, searches every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.llm.tables import read_table

#: Spellings of one expression up to which optional parts are written out.
MAX_SPELLINGS = 64


class SecretRule(NamedTuple):
    """A kind of secret: its expression, and the least length of ``group``.
    Shorter matches are dropped, but the text they cover is used up."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
RULES = BASE_RULES + (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _spellings(parsed) -> list[list[str]]:
    """Ways to spell a parsed expression, each a list of literal runs with
    unknown text between them."""
    unknown = [["", ""]]
    ways = [[""]]
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                options = [[chr(value).lower()]]
            case "SUBPATTERN":
                options = _spellings(value[-1])
            case "BRANCH":
                options = [way for branch in value[1] for way in _spellings(branch)]
            case "MAX_REPEAT" if value[0] > 0:
                options = [[*way, ""] for way in _spellings(value[2])]
            case "MAX_REPEAT" if value[1] == 1 and str(value[2][0][0]) == "LITERAL":
                options = [[""], *_spellings(value[2])]
            case _:
                options = unknown
        if len(ways) * len(options) > MAX_SPELLINGS:
            options = unknown
        ways = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in ways for b in options]
    return ways


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Lower-case trigrams that a match needs: all of at least one of the lists.
    None if some match needs none."""
    branches = {
        tuple(sorted({run[i : i + 3] for run in way for i in range(len(run) - 2)}))
        for way in _spellings(regex_parser.parse(pattern))
    }
    return None if () in branches else [list(branch) for branch in sorted(branches)]


def postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: a row ``trigram``, ``key`` for each of ``trigrams``
    that occurs in the text of document ``key``, in either case."""
    lowered = docs.select("key", F.lower("text").alias("text"))
    present = F.array(*(F.when(F.col("text").contains(t), F.lit(t)) for t in trigrams))
    return lowered.select("key", F.explode(F.array_compact(present)).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """Intersect postings: documents ``key`` with the ``rules`` whose query they
    satisfy."""
    held = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))

    def satisfied(query: list[list[str]]) -> Column:
        branches = (F.size(F.array_intersect("held", F.array(*map(F.lit, b)))) == len(b) for b in query)
        return reduce(Column.__or__, branches)

    rules = F.array(*(F.when(satisfied(query), F.lit(kind)) for kind, query in queries.items()))
    return held.select("key", F.array_compact(rules).alias("rules")).where(F.size("rules") > 0)


def matches(text: Column, rule: SecretRule, order: int) -> Column:
    """Spans of a rule in a text, leftmost first and without overlaps, as
    ``start`` and ``end`` in characters (end exclusive)."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    span = "struct<start:int,rule:int,kind:string,end:int,length:int>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.length(part["hit"])
        found = F.struct(
            start.alias("start"), F.lit(order).alias("rule"), F.lit(rule.kind).alias("kind"), end.alias("end"),
            F.length(part["value"]).alias("length"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(found)).alias("spans"))

    hits = F.filter(parts, lambda part: part["hit"].isNotNull())
    return F.filter(F.aggregate(hits, begin, add)["spans"], lambda s: s["length"] >= rule.min_length)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` for every document (``doc_id``, ``text``): an
    array of ``start``, ``rule`` (its place in ``rules``), ``kind``, ``end`` and
    ``length``, ordered by start and rule.

    A NULL or empty text has no spans.  Rows that share an id, or have none, are
    each searched; other columns are ignored."""
    # Rows without an id are told apart by their text.  Rows that share a key
    # are candidates together, which can only add a search.
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id"), F.xxhash64("text")).alias("key"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    if queries:
        trigrams = sorted({t for query in queries.values() for branch in query for t in branch})
        keyed = keyed.join(candidates(postings(keyed, trigrams), queries), "key", "left")
    none = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int,length:int>>")
    found = []
    for order, rule in enumerate(rules):
        likely = F.array_contains("rules", rule.kind) if rule.kind in queries else F.col("text").rlike(rule.pattern)
        found.append(F.when(likely, matches(F.col("text"), rule, order)).otherwise(none))
    return keyed.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts of the three base kinds, a
    digest of their spans for comparing scans, and all spans."""
    found = find_secrets(read_table(spark, location, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))
    return found.select(
        "doc_id", *(count(rule.kind) for rule in BASE_RULES),
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"),
    )
