"""URL filters: host and path rules looked up through short digest prefixes.

A URL is expanded into expressions, each made of a suffix of its host and a
prefix of its path. Expressions meet rules on the first digits of their
SHA-256 digest; the full digest then confirms the match, and the longest
matching rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelwatch.llm.columns import broadcast_if_small

#: Hex digits of the digest that the join compares.
PREFIX_DIGITS = 8
URL_PATTERN = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text between the first `://` and the next `/`, `?` or `#`, A-Z lower-cased."""
    host = F.coalesce(F.regexp_extract(url, URL_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Text after the host up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, URL_PATTERN, 2), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and every domain above it: `a.b.c`, `b.c`, `c`."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Judge every page's URL by the longest rule that fits it.

    `rules` has the strings `host`, `path` (with its leading slash) and
    `verdict`. A rule fits its host and all subdomains if the URL's path
    starts with the rule's path. Of equally long rules the one with the longer
    host wins, then the greater verdict (`block` over `allow`). Rules with a null
    field are ignored. URLs without a fitting rule get a null `rule` and the
    default verdict. A URL that is null or has no `://` has an empty host and
    path and fits no rule. Returns one row per page, repeated rows included:
    the page id, `host`, `path`, `rule`, `verdict`.
    """
    judged = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"),
                          url_path(F.col(url)).alias("path"))
    known = (rules.select("host", "path", "verdict").dropna().distinct()
             .select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
                     F.length("path").alias("path_length"), "verdict")
             .withColumn("digest", F.sha2("rule", 256))
             .withColumn("digest_prefix", F.substring("digest", 1, PREFIX_DIGITS)))
    lengths = known.select(F.array_sort(F.collect_set("path_length")).alias("path_lengths"))

    # Places repeat far less than pages, so each is looked up once.
    places = judged.where("host <> ''").select("host", "path").distinct().crossJoin(F.broadcast(lengths))
    prefixes = F.transform(
        F.filter("path_lengths", lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    expressions = (places
                   .select("host", "path", F.explode(host_suffixes(F.col("host"))).alias("suffix"),
                           prefixes.alias("prefixes"))
                   .select("host", "path", F.explode("prefixes").alias("prefix"), "suffix")
                   .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("url_digest"))
                   .withColumn("digest_prefix", F.substring("url_digest", 1, PREFIX_DIGITS)))
    small = broadcast_if_small(known, F.length("rule") + F.lit(150))
    best = (expressions.join(small, "digest_prefix").where("url_digest = digest")
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")).alias("best")))
    return (judged.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
