"""Allow and block rules for URLs, matched by hashed host suffixes and path prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path with its leading slash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``page_id`` of every page.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all hosts
    below it if the URL's path starts with the rule's path.  The longest fitting
    rule (host and path together) wins; at equal length the longer host, then
    ``block``.  Pages without a fitting rule get ``default`` and a null rule.

    Each distinct URL is expanded into its host suffixes and path prefixes, of
    the label counts and lengths that occur among the rules only.  The
    expressions are joined with the rules on the first 32 bits of their SHA-256
    digests and confirmed by the whole digest.  Null URLs and repeated rows are
    judged like any other.
    """
    listed = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
              .select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
                      F.col("verdict").alias("rule_verdict"))
              .withColumn("rule", F.concat("rule_host", "rule_path"))
              .withColumn("rule_digest", _digest(F.concat_ws(" ", "rule_host", "rule_path")))
              .withColumn("short", _short(F.col("rule_digest"))))
    sizes = listed.agg(F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"),
                       F.collect_set(F.length("rule_path")).alias("lengths")).first()

    places = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels, lengths = (F.array(*map(F.lit, sorted(x))).cast("array<int>") for x in sizes)
    distinct = places.select("host", "path").distinct()
    parts = F.split("host", r"\.")
    hosts = F.transform(F.filter(labels, lambda n: n <= F.size(parts)),
                        lambda n: F.concat_ws(".", F.slice(parts, F.size(parts) - n + 1, n)))
    paths = F.transform(F.filter(lengths, lambda n: n <= F.length("path")),
                        lambda n: F.substring(F.col("path"), F.lit(1), n))
    expanded = (distinct.withColumn("suffix", F.explode(hosts)).withColumn("prefix", F.explode(paths))
                .withColumn("digest", _digest(F.concat_ws(" ", "suffix", "prefix")))
                .withColumn("short", _short(F.col("digest"))))
    order = F.struct(F.length("rule"), F.length("rule_host"), F.col("rule_verdict") == "block", "rule", "rule_verdict")
    best = (expanded.join(listed, "short").where(F.col("digest") == F.col("rule_digest"))
            .groupBy("host", "path").agg(F.max(order).alias("best")))
    return (places.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")))
