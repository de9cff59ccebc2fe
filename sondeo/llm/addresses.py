"""Web addresses allowed or blocked by rules, with one decision for all addresses of a page.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sondeo.llm.components import connected_components
from sondeo.sources.tables import read_table

# Host, path and verdict of each rule of :func:`page_verdicts`.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _part(url: Column, rest: str) -> Column:
    """What the first group of ``rest`` finds after the first ``://``; empty without one."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://" + rest, 1), F.lit(""))


def host(url: Column) -> Column:
    return F.translate(_part(url, "([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return _part(url, "[^/?#]*([^?#]*)")


def address(url: Column) -> Column:
    """Host, path and query: what tells pages apart.  Null without a host."""
    rest = _part(url, "[^/?#]*([^#]*)")
    return F.when(host(url) != "", F.concat(host(url), F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def page_links(pages: DataFrame) -> DataFrame:
    """Addresses that ``pages(url, html)`` declare to be their own: canonical links and immediate redirects.

    Returns ``a, b`` with one row for each declaration.  Targets may be
    relative; steps such as ``..`` in them are not resolved.
    """
    tags = F.explode(F.regexp_extract_all("html", F.lit(r"(?is)(<(?:link|meta)\b[^>]*>)")))
    found = pages.select("url", tags.alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?is)^<link\b.*\brel\s*=\s*[\"']?[^\"'>]*\bcanonical\b"),
                       F.regexp_extract("tag", r"(?is)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)", 1))
    redirect = F.when(F.col("tag").rlike(r"(?is)^<meta\b.*\bhttp-equiv\s*=\s*[\"']?refresh\b"),
                      F.regexp_extract("tag", r"(?is)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)", 1))
    target = F.replace(F.coalesce(canonical, redirect), F.lit("&amp;"), F.lit("&"))
    named = found.select("url", target.alias("target")).where("target <> ''")
    site = F.concat(F.lit("http://"), host(F.col("url")))
    folder = F.regexp_extract(path(F.col("url")), "(?s)^(.*/)", 1)
    whole = (F.when(F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("target"))
             .when(F.col("target").startswith("//"), F.concat(F.lit("http:"), F.col("target")))
             .when(F.col("target").startswith("/"), F.concat(site, F.col("target")))
             .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), F.col("target"))))
    return named.select(address(F.col("url")).alias("a"), address(whole).alias("b"))


def longest_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest of ``rules(host, path, verdict)`` that fits each of ``places(host, path)``.

    A rule fits its host and all subdomains where the path starts with the
    rule's.  Each place is looked up by the ends of its host and the starts of
    its path that have the length of some rule's, so a long list of rules is
    joined by equality.  Of equal rules, allow wins.

    Returns ``host, path, rule, verdict`` for places that a rule fits.
    """
    labels, lengths = rules.agg(F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.char_length("path"))).first()
    ends = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in labels]))
    starts = F.array_distinct(F.array(*[F.substring("path", 1, n) for n in lengths]))
    tried = (places.where("host <> ''").select("host", "path").distinct()
             .withColumn("domain", F.explode(ends)).withColumn("start", F.explode(starts)))
    named = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), F.concat("host", "path").alias("rule"), "verdict")
    order = F.struct(F.char_length("rule"), F.col("verdict") == "allow")
    return (tried.join(named, ["domain", "start"]).groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "verdict"), order).alias("best")).select("host", "path", "best.*"))


def judged(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Allow or block each of ``pages(page_id, url)``.

    A page follows the longest rule that fits it.  Without one it follows the
    rules of its other addresses, those that ``links(a, b)`` lead to or from
    over any number of steps: allowed if any of them is allowed, else blocked
    if any is blocked.  All other pages are allowed, those without a url or
    ``://`` included.  Other columns are ignored, repeated rows are judged each.

    Returns ``page_id, host, path, rule, verdict``.
    """
    linked = connected_components(links)
    linked = linked.union(linked.select("component", "component").distinct())
    aliases = linked.withColumn("url", F.concat(F.lit("http://"), F.col("node"))).select(
        F.col("node").alias("address"), "component", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rows = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), address(F.col("url")).alias("address"))
    ruled = longest_rules(rows.select("host", "path").union(aliases.select("host", "path")), rules)
    shared = aliases.join(ruled, ["host", "path"]).groupBy("component").agg(F.min("verdict").alias("shared"))  # allow sorts first
    decided = aliases.join(shared, "component").select("address", "shared")
    return rows.join(ruled, ["host", "path"], "left").join(decided, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked by ``RULES`` and by what its html names as its other addresses."""
    pages = read_table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judged(pages, rules, page_links(pages))
