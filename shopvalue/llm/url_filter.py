"""Judges URLs by a list of host and path rules.

Every URL is expanded into the host-suffix and path-prefix expressions that a
rule could name.  Expressions and rules meet in an equi-join on the first bits
of their digests; the full digest then confirms the match and the longest
rule decides.  All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT_HASH_HEX = 8
#: Verdict on a URL that no rule fits.
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _expressions(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """Host suffixes of the given numbers of labels, each with path prefixes of the given lengths."""
    parts = F.split(host, r"\.")
    suffixes = F.array(*[
        F.when(F.size(parts) >= n, F.array_join(F.slice(parts, -n, n), ".")) for n in labels])
    prefixes = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths])
    pairs = F.transform(F.array_compact(suffixes), lambda h: F.transform(
        F.array_compact(prefixes), lambda p: F.concat(h, p)))
    return F.flatten(pairs)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    ``rules`` has the columns host, path and verdict.  A rule fits its host
    and all subdomains if the URL's path starts with the rule's path; of
    several, the longest wins, then the one with the longer host, then
    ``allow``.  Rules with a null in any column are ignored.  One row comes
    back for each page.  A URL that is null or has no ``://`` has an empty
    host and path, no rule, and the default verdict, as has any other URL
    that no rule fits.
    """
    rules = rules.select("host", "path", "verdict").dropna().distinct()
    labels = [r[0] for r in rules.select(F.size(F.split("host", r"\."))).distinct().collect()]
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    cut = pages.select(F.col("page_id").cast("long"), "url").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not labels:
        return cut.select("*", F.lit(None).cast("string").alias("rule"), F.lit(DEFAULT_VERDICT).alias("verdict"))

    # Rules look at the start of a path only, so URLs that agree there are judged once.
    start = F.substring("path", 1, max(lengths))
    digest = F.sha2(F.col("rule"), 256)
    listed = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict",
    ).select("*", digest.alias("digest"), F.substring(digest, 1, SHORT_HASH_HEX).alias("short"))
    asked = (
        cut.filter("host <> ''").select("host", start.alias("start")).distinct()
        .select("host", "start", F.explode(_expressions(F.col("host"), F.col("start"), labels, lengths)).alias("expression"))
        .select("host", "start", F.sha2("expression", 256).alias("asked"))
        .withColumn("short", F.substring("asked", 1, SHORT_HASH_HEX))
    )
    rank = F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == "allow").alias("allowed"), "rule", "verdict")
    decided = (
        asked.join(listed, "short").filter("asked = digest")
        .groupBy("host", "start").agg(F.max(rank).alias("best"))
        .select(F.col("host").alias("fit_host"), F.col("start").alias("fit_start"), "best.rule", "best.verdict")
    )
    return cut.join(decided, (F.col("host") == F.col("fit_host")) & (start == F.col("fit_start")), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))
