"""Allow and block rules for URLs, each for a host with its subdomains and a path prefix.

A rule's host is written backwards, ``example.net/en/`` as ``net.example`` and
``/en/``, so that all URLs under a rule lie in one interval of a sorted list.  URLs
and the bounds of the rules' intervals are sorted together and swept once.  A rule
is pushed where its interval begins and popped where it ends; as prefixes are
nested or apart, the number of open rules tells which one is innermost: the last
that was pushed to that depth.

Each host that has rules is swept on its own.  URLs under a host that holds many of them
are dealt out to several sweeps, and only that host's rules are copied to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashpulse.llm.staging import small, staged

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What is between the first ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty if there is nothing or no ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _backwards(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _key(domain: str, path: str) -> Column:
    """Sorts as bytes; the zero byte ends the host, so that ``net`` isn't a prefix of ``network``."""
    return F.encode(F.concat(F.col(domain), F.lit("\0"), F.col(path)), "UTF-8")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with the ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    ``rules`` has ``rule``, a host and a path prefix in one string, and ``verdict``.  A
    rule fits a URL if its host is the URL's or a parent of it and the URL's path
    starts with the rule's.  The longest fitting rule wins; without one, ``rule`` is
    null and the verdict ``otherwise``.  If a rule is given twice, the greater verdict
    in text order counts (``block`` over ``allow``).  Columns of ``pages`` with one of
    the four names are replaced; a null URL has an empty host and path.
    """
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).drop("rule", "verdict")
    rule_host = F.substring_index("rule", "/", 1)
    rules = (rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
             .withColumns({"labels": F.split(rule_host, r"\."), "rule_path": F.expr(
                 "substring(rule, length(substring_index(rule, '/', 1)) + 1)")}))
    depth = rules.agg(F.max(F.size("labels"))).first()[0] or 0

    # Each URL stands under its host and its parents, as far as rules go.
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(depth, 1)))),
                          lambda n: F.slice(labels, -n, n))
    domain = F.explode(F.transform(parents, _backwards)).alias("domain")
    urls = pages.select("host", "path").distinct().select("host", "path", domain)

    # A domain with rules gets shares by how many of the pages are under it.
    rules = rules.withColumn("domain", _backwards(F.col("labels")))
    loads = staged(pages.select(domain).groupBy("domain").agg(F.count("*").alias("n")).join(rules, "domain", "left_semi"), "loads")
    every = max(loads.agg(F.sum("n")).first()[0] or 0, 1)
    most = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = small(loads.select("domain", F.ceil(F.col("n") * most / every).cast("int").alias("shares")))
    bounds = rules.join(shares, "domain").select(
        "rule", "verdict", "domain", _key("domain", "rule_path").alias("key"),
        F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    nothing = F.lit(None).cast("string")
    sweep = urls.join(shares, "domain").select(
        "domain", F.pmod(F.xxhash64("host", "path"), F.col("shares")).cast("int").alias("share"),
        _key("domain", "path").alias("key"), F.lit(0).alias("step"), "host", "path",
        nothing.alias("rule"), nothing.alias("verdict"),
    ).unionByName(bounds.select(
        "domain", "share", "key", F.lit(1).alias("step"), nothing.alias("host"), nothing.alias("path"), "rule", "verdict",
    )).unionByName(bounds.select(
        "domain", "share", F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(-1).alias("step"),
        nothing.alias("host"), nothing.alias("path"), nothing.alias("rule"), nothing.alias("verdict")))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    in_order = Window.partitionBy("domain", "share").orderBy("key", F.desc("step")).rowsBetween(*so_far)
    at_depth = Window.partitionBy("domain", "share", "open").orderBy("key", F.desc("step")).rowsBetween(*so_far)
    pushed = F.when(F.col("rule").isNotNull(), F.struct("rule", "verdict"))
    found = (sweep.withColumn("open", F.sum("step").over(in_order))
             .withColumn("inner", F.last(pushed, ignorenulls=True).over(at_depth))
             .where("host is not null and open > 0"))
    best = found.groupBy("host", "path").agg(F.max(F.struct(
        F.length("inner.rule").alias("size"), F.length(F.substring_index("inner.rule", "/", 1)).alias("host_size"),
        F.col("inner.rule").alias("rule"), F.col("inner.verdict").alias("verdict"))).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        *(c for c in pages.columns if c not in ("host", "path")), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
