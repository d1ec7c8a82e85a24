"""Allow and block rules for URLs, matched by hashed URL expressions.

A rule is a host and the start of a path; it fits the host and its subdomains.
Each URL is expanded into every host suffix and path prefix that a rule could
equal.  The expressions meet the rules on a short prefix of their digests, full
digests confirm a match, and of the rules that fit a URL the longest decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Language and site rules of the crawl: host, start of the path, verdict.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_HASH_PREFIX = 8  # hex digits, 32 bits


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """The verdict on every URL: id column, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules``: ``host``, ``path``, ``verdict``.  URLs that no rule fits get
    ``default`` and a null rule, as do null URLs and texts without ``://``.  Of
    equal rules with different verdicts ``block`` wins.  Rules with a null in
    any column are ignored.  Every row is judged, repeated ones too.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    # How many labels and path characters rules have: a URL needs no other
    # expressions.  There are at most as many shapes as a URL has characters squared,
    # in practice a few dozen, whatever the number of rules.
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("characters")).distinct().collect()
    rule = F.concat("host", "path")
    known = rules.select(rule.alias("rule"), F.sha2(rule, 256).alias("rule_digest"), (F.col("verdict") == "block").alias("blocks")).withColumn("prefix", F.left("rule_digest", F.lit(_HASH_PREFIX)))

    host, path = host_and_path(F.col(url_column))
    # The row's number keeps repeated rows apart.
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path")).withColumn("row", F.monotonically_increasing_id())
    labels = F.size(F.split("host", r"\."))
    expressions = [
        F.when((labels >= s.labels) & (F.length("path") >= s.characters), F.concat(F.substring_index("host", ".", -s.labels), F.left("path", F.lit(s.characters))))
        for s in shapes
    ] or [F.lit(None).cast("string")]
    expanded = urls.withColumn("expression", F.explode(F.array(*expressions))).withColumn("digest", F.sha2("expression", 256))
    matches = expanded.join(known, (F.left("digest", F.lit(_HASH_PREFIX)) == F.col("prefix")) & (F.col("digest") == F.col("rule_digest")), "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule"), "blocks", "rule"))).alias("best")
    return (
        matches.groupBy("row", "id", "host", "path").agg(best)
        .select(
            F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"),
            F.when(F.col("best.blocks"), "block").when(~F.col("best.blocks"), "allow").otherwise(default).alias("verdict"),
        )
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page of a folder by the crawl rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
