"""Allow and block pages by URL rules, and carry blocks over to aliases of a URL.

A rule names a host and a path and fits the host, its subdomains and every path
that starts with its own; the longest rule that fits decides. Pages without a
rule follow their aliases: URLs that redirect to each other, name each other as
canonical, or differ only in scheme, ``www.``, query or fragment form one
component, found without gathering it in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.store import stored

#: (verdict, host, path)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_key(url: Column) -> Column:
    """One name for URLs that differ only in scheme, ``www.``, query, fragment or a final slash."""
    whole = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(whole != "", whole)


def link_target(url: Column, target: Column) -> Column:
    """The URL that ``target`` means on the page ``url``: whole, without scheme, from the host's root or from the page's folder."""
    there = F.regexp_extract(target, r"^[^?#]*", 0)
    folder = F.coalesce(F.nullif(F.regexp_extract(url_path(url), r"^(?s).*/", 0), F.lit("")), F.lit("/"))
    path = F.when(there == "", url_path(url)).when(there.startswith("/"), there).otherwise(F.concat(folder, there))
    steps = F.aggregate(
        F.split(path, "/"),
        F.array().cast("array<string>"),
        lambda done, x: F.when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(x == ".", done)
        .otherwise(F.concat(done, F.array(x))),
    )
    inside = F.concat(F.lit("http://"), url_host(url), F.array_join(steps, "/"))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(url_host(url) != "", inside)
    )


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links (a, b) between the keys of pages and of the canonical or refresh target their HTML names."""
    url, html = F.col(url_col), F.col(html_col)
    targets = F.array(*[F.regexp_extract(html, p, 1) for p in (_CANONICAL, _REFRESH)])
    rows = pages.select(url.alias("url"), F.explode(targets).alias("target")).where("target != ''")
    return rows.select(url_key(F.col("url")).alias("a"), url_key(link_target(F.col("url"), F.col("target"))).alias("b"))


def fitting_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``ruled``, the verdict, to pages with ``row``, ``host`` and ``path``; null without a rule."""
    dots = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(dots)), lambda i: F.array_join(F.slice(dots, i, F.size(dots)), "."))
    fits = (
        pages.select("row", "path", F.explode(suffixes).alias("rule_host"))
        .join(rules, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .groupBy("row")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "ruled")).alias("best"))
        .select("row", "best.rule", "best.ruled")
    )
    return pages.join(fits, "row", "left")


def judge_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has verdict, host and path; ``redirects`` may add links between
    URLs as (source, target). A page's own rule decides. Without one, it is
    allowed if any alias has an allow rule, else blocked if any has a block rule,
    else allowed. A null URL, or one without ``://``, has empty host and path, no
    alias and no rule. Repeated rows and ids stay separate rows.
    """
    named = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("ruled"))
    url = F.col(url_col)
    links = alias_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.union(redirects.select(url_key(F.col("source")), url_key(F.col("target"))))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "key")
    # pages with one URL share their verdict, so each URL is judged once
    urls = pages.select(url.alias("row")).distinct().where("row IS NOT NULL")
    urls = urls.select("row", url_host(F.col("row")).alias("host"), url_path(F.col("row")).alias("path"), url_key(F.col("row")).alias("key"))
    judged = fitting_rules(urls, named).join(groups, "key", "left").withColumn("group", F.coalesce("component", "key"))
    judged = stored(judged.select("row", "group", "rule", "ruled"), "judged-urls")
    spread = judged.where("ruled IS NOT NULL").groupBy("group").agg(F.min("ruled").alias("shared"))
    verdicts = judged.join(spread, "group", "left").select(
        F.col("row").alias("judged_url"), "rule", F.coalesce("ruled", "shared", F.lit("allow")).alias("verdict")
    )
    rows = pages.select(F.col(id_col).alias("page_id"), url.alias("page_url"))
    return rows.join(verdicts, F.col("page_url") == F.col("judged_url"), "left").select(
        "page_id", url_host(F.col("page_url")).alias("host"), url_path(F.col("page_url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
