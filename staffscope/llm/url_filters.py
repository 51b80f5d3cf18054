"""URL filters: allow and block rules that also reach a page's other addresses.

A rule names a host, with all its subdomains, and the start of a path. Pages
that redirect to each other or name a common canonical address are one page:
a block on any of its addresses holds for those that no rule names, unless
another of them is allowed explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.llm.components import connected_components
from staffscope.llm.storage import read_columns, stored

#: (verdict, host, start of the path)
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_query(url: Column) -> Column:
    """The query with its question mark, up to the fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target) of the canonical links and refresh redirects in pages' html."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    tag = F.col("tag")
    href = F.regexp_extract(tag, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(tag, r"""(?i)\burl\s*=\s*['"]?([^"'\s>]+)""", 1)
    found = pages.select("url", F.explode(tags).alias("tag")).select(
        "url", F.when(tag.rlike(r"""(?i)\brel\s*=\s*["']?canonical\b"""), href)
        .when(tag.rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""), refresh)
        .alias("href")).where(F.length("href") > 0)
    root = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return found.select("url", F.when(F.col("href").contains("://"), F.col("href"))
                        .when(F.col("href").startswith("//"), F.concat(F.lit("http:"), "href"))
                        .when(F.col("href").startswith("/"), F.concat(root, "href"))
                        .otherwise(F.concat(folder, "href")).alias("target"))


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) of the longest rule that fits each address.

    ``rules`` has verdict, rule_host and rule_path and may be of any size: an
    address meets only the rules of its own host and the domains above it.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(
        F.slice(labels, i + 1, F.size(labels)), "."))
    name = F.concat("rule_host", "rule_path")
    fitting = (addresses.select("host", "path", F.explode(domains).alias("rule_host"))
               .join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
               .select("host", "path", F.struct(
                   F.length(name).alias("length"), name.alias("rule"), "verdict").alias("fit")))
    return (fitting.groupBy("host", "path").agg(F.max("fit").alias("fit"))
            .select("host", "path", "fit.rule", "fit.verdict"))


def filter_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Judge the url of every page.

    ``pages`` has page_id, url and html; ``redirects`` may add (url, target)
    pairs from a crawl log. Returns page_id, url, host, path, rule (None where
    no rule fits), verdict and ``aliased`` (decided by another address of the
    page). An address without a rule is allowed unless its page is blocked
    under another address and allowed under none. Addresses that differ only
    in scheme, fragment or the host's case are one; those with different
    queries are not. A url that is NULL or has no ``://`` has empty host and
    path and is allowed. Repeated pages are
    judged alike.
    """
    address = lambda url: (url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
                           url_query(F.col(url)).alias("query"))
    own = pages.select("page_id", "url", *address("url"))
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = stored(links.select(F.struct(*address("url")).alias("a"), F.struct(*address("target")).alias("b"))
                   .where((F.col("a.host") != "") & (F.col("b.host") != "")).distinct(), "url-links")
    places = (own.select("host", "path").where(F.col("host") != "")
              .unionByName(links.select("a.host", "a.path")).unionByName(links.select("b.host", "b.path")).distinct())
    decided = stored(match_rules(places, rules), "url-rules")

    aliases = connected_components(links, "url-aliases")
    members = aliases.unionByName(
        aliases.select(F.col("component").alias("node"), "component").distinct())
    members = members.select("node.*", "component").join(decided, ["host", "path"], "left")
    verdicts = members.groupBy("component").agg(F.min("verdict").alias("page_verdict"))
    inherited = (members.where(F.col("verdict").isNull()).join(verdicts, "component")
                 .where(F.col("page_verdict") == "block")
                 .select("host", "path", "query", F.lit(True).alias("aliased")))
    aliased = F.coalesce("aliased", F.lit(False))
    return (own.join(decided, ["host", "path"], "left").join(inherited, ["host", "path", "query"], "left")
            .select("page_id", "url", "host", "path", "rule", F.coalesce(
                "verdict", F.when(aliased, "block").otherwise("allow")).alias("verdict"), aliased.alias("aliased")))


def run_url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    pages = read_columns(spark, data_dir, "pages", "page_id", "url", "html")
    rules = spark.createDataFrame(RULES, "verdict string, rule_host string, rule_path string")
    return filter_urls(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict", "aliased")
