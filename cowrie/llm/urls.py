"""URL filtering that follows redirects and canonical links.

A rule blocks or allows a host, its subdomains and a path prefix.  Pages escape
such rules under other addresses: a redirect, a canonical link to the listed
page, or the same page with tracking parameters.  So addresses that name the
same page form one alias group, found as connected components over those links,
and a block of one address holds for the aliases that no rule covers, unless a
rule explicitly allows one of the group.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.llm.tables import read_table
from cowrie.operators.graph import component_labels
from cowrie.sources.tables import saved

LINK_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
#: Query parameters that only say where a visitor came from.
TRACKING = r"(?i)(?<=[?&])(utm_[a-z]+|ref|gclid|fbclid)=[^&]*(&|$)"


class Rule(NamedTuple):
    """``allow`` or ``block`` a host with its subdomains from a path on."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty if there is no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_key(url: Column) -> Column:
    """One text for all spellings of an address: without scheme, fragment,
    tracking parameters and closing slash.  NULL if there is no ``://``."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1), TRACKING, "")
    key = F.concat(host_of(url), F.regexp_replace(path_of(url), r"/+$", ""), F.regexp_replace(query, r"[?&]$", ""))
    return F.when(url.contains("://"), key)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its ``text`` and ``verdict``."""
    found = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def absolute(target: Column, url: Column) -> Column:
    """The address that ``target`` means on the page ``url``.  Addresses that don't
    lead to a host, such as ``mailto:``, stay as they are."""
    origin, path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), path_of(url)
    full = (
        F.when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.rlike("^[?#]"), F.concat(origin, path, target))
        .otherwise(F.concat(origin, F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)?", 1), target))
    )
    # ".." drops the folder before it, but not the empty name before the first "/".
    above = lambda names: F.slice(names, 1, F.greatest(F.size(names) - 1, F.lit(1)))
    step = lambda names, name: F.when(name == "..", above(names)).when(name == ".", names).otherwise(F.concat(names, F.array(name)))
    names = F.aggregate(F.split(path_of(full), "/"), F.array().cast("array<string>"), step)
    resolved = F.concat(F.regexp_extract(full, r"(?s)^.*?://[^/?#]*", 0), F.array_join(names, "/"), F.regexp_extract(full, r"(?s)[?#].*", 0))
    return F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target).otherwise(resolved)


def page_links(pages: DataFrame) -> DataFrame:
    """Links ``url``, ``target`` from pages (``url``, ``html``) to the absolute
    address of their canonical link and of their immediate redirect."""
    canonical = F.regexp_extract(F.regexp_extract("html", LINK_TAG, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    redirect = F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    tagged = pages.where(F.col("html").rlike(r"(?i)\brel\s*=\s*[\"']?canonical|http-equiv\s*=\s*[\"']?refresh"))
    found = tagged.select("url", F.explode(F.array(canonical, redirect)).alias("target")).where("target != ''")
    return found.withColumn("target", absolute(F.col("target"), F.col("url"))).where(F.col("target").contains("://"))


def judge(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Judge every page (``page_id``, ``url``) by ``rules`` and by ``links``
    (``url``, ``target``) between addresses of the same page.

    Returns for each row ``page_id``, ``host``, ``path``, ``rule`` (the longest
    that fits, or NULL) and ``verdict``: that rule's; else ``block`` if the
    address has an alias that a rule blocks and none that a rule allows; else
    ``allow``.  An address that only occurs in a link counts as an alias too.
    A NULL url, or one without ``://``, has an empty host and path and no
    aliases.  Repeated rows are judged alike; other columns are ignored."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    addressed = pages.select("page_id", "url", host.alias("host"), path.alias("path"), page_key(F.col("url")).alias("key"))
    ruled = addressed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).drop("url")
    edges = saved(
        links.select("url", "target", page_key(F.col("url")).alias("src"), page_key(F.col("target")).alias("dst")), "aliases"
    )
    groups = saved(component_labels(edges.select("src", "dst")), "alias-groups")
    keyed = lambda df: df.join(groups, df["key"] == groups["id"], "left").withColumn("group", F.coalesce("component", "key"))
    linked = edges.select(F.explode(F.array("url", "target")).alias("url")).select(
        page_key(F.col("url")).alias("key"),
        matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("said"),
    )
    known = ruled.select("key", F.col("found.verdict").alias("said")).unionByName(linked).where("said IS NOT NULL")
    blocked = (
        keyed(known.distinct())
        .groupBy("group")
        .agg(F.max(F.col("said") == "block").alias("block"), F.max(F.col("said") == "allow").alias("allow"))
        .where("block AND NOT allow")
        .select(F.col("group").alias("blocked_group"))
    )
    judged = keyed(ruled)
    judged = judged.join(saved(blocked, "blocked-groups"), judged["group"] == F.col("blocked_group"), "left")
    inherited = F.when(F.col("blocked_group").isNotNull(), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("found.text").alias("rule"), F.coalesce("found.verdict", inherited).alias("verdict")
    )


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Judge every row of ``pages`` by the rules and the links in its HTML."""
    pages = read_table(spark, location, "pages")
    return judge(pages, page_links(pages))
