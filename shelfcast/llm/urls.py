"""URL allow and block rules, looked up by short hash prefixes.

A rule is a host and a path. It fits every URL whose host is the rule's host or
one of its subdomains and whose path starts with the rule's path. Each distinct
(host, path) of the URLs is expanded into host-suffix and path-prefix
expressions, but only of the shapes (labels of the host, length of the path)
that some rule has, so a long URL stays cheap. The expressions meet the rules
in an equi-join on the first digits of their digests; the full digests confirm
the match, and the longest fitting rule wins (then the longer host, then
``block``).

A null URL, or one without ``://``, has an empty host and path. URLs that no
rule fits get the default verdict. Every input row, repeated or not, gives one
output row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

#: Rules of the page filter: host, path, verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Verdict on URLs that no rule fits.
DEFAULT_VERDICT = "allow"
#: Hexadecimal digits of the digest by which expressions and rules meet.
PREFIX_DIGITS = 8

URL_PATTERN = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of a URL."""
    host = F.coalesce(F.regexp_extract(url, URL_PATTERN, 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, URL_PATTERN, 2), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A rules table (``host, path, verdict``) from a short list."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning rule of each distinct ``host, path`` that has one: ``host, path, rule, verdict``."""
    rules = rules.filter(F.col("host") != "").select(
        F.concat("host", "path").alias("rule"),
        F.col("verdict").alias("rule_verdict"),
        F.char_length("host").alias("host_length"),
        F.struct(_labels(F.col("host")).alias("labels"), F.char_length("path").alias("length")).alias("shape"),
    )
    shapes = rules.agg(F.collect_set("shape")).scalar()
    digests = rules.select("rule", "rule_verdict", "host_length", F.sha2("rule", 256).alias("rule_digest"))
    digests = digests.withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))

    sites = urls.select("host", "path").distinct().withColumn("shapes", shapes)
    fits = F.filter("shapes", lambda s: (s["labels"] <= _labels(F.col("host")))
                    & (s["length"] <= F.char_length("path")))
    expressions = sites.select("host", "path", F.explode(fits).alias("shape")).select(
        "host", "path",
        F.sha2(F.concat(F.expr("substring_index(host, '.', -shape.labels)"),
                        F.expr("substring(path, 1, shape.length)")), 256).alias("digest"))
    met = expressions.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)).join(digests, "prefix")
    order = F.struct(F.char_length("rule"), F.col("host_length"), F.col("rule_verdict") == "block")
    best = F.max_by(F.struct("rule", F.col("rule_verdict").alias("verdict")), order)
    return met.filter(F.col("digest") == F.col("rule_digest")).groupBy("host", "path").agg(
        best.alias("best")).select("host", "path", "best.*")


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``urls`` (``page_id, url``)."""
    host, path = host_and_path(F.col("url"))
    parts = urls.select("page_id", host.alias("host"), path.alias("path"))
    # The extra key makes both sides of the join shuffle anew, so that Spark can split a site with very many pages.
    site = F.xxhash64("host", "path")
    matched = match_rules(parts, rules).withColumn("site", site)
    return parts.withColumn("site", site).join(matched, ["site", "host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the page rules on every page of ``data_dir``."""
    return judge_urls(read_table(spark, data_dir, "pages"), rules_table(spark, PAGE_RULES))
