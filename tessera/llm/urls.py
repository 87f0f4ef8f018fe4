"""URL filtering by hashed host-suffix and path-prefix expressions.

Every URL is expanded into the expressions a rule could have (each suffix of its host with each
directory prefix of its path).  Expressions meet rules in an equi-join on a short hash prefix; a
full digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_host_and_path(df: DataFrame, url: str) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a null url or one without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, UPPER.lower())
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return df.withColumns({"host": host, "path": path})


def directory(path: Column) -> Column:
    """A path up to its last slash, or nothing."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules as a table: (verdict, host, path prefix)."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (text of the deciding rule, or null) and ``verdict``.

    A rule fits its host and every subdomain when the url's path starts with the rule's path.  The
    longest fitting rule wins; of equally long ones that with the longer host, then ``block``.  A url
    that no rule fits gets ``default``.  Repeated urls are judged once.  Input columns named like a
    new one are replaced; an empty table gives an empty result; rules with a null part fit nothing.  The
    work for a url grows with the labels of its host and with the depth of the rules, not with its own folders.
    """
    named = with_host_and_path(pages.drop("rule", "verdict"), url)
    places = named.select("host", "path").distinct()

    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    # No rule fits a folder deeper than the deepest rule's own, however many a path has.
    deepest = rules.agg(F.max(F.size(F.split("path", "/")))).first()[0] or 1
    parts = F.split("path", "/", deepest + 1)
    folders = F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts), F.lit(deepest)) - 1),
        lambda i: F.when(i == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/"))),
    )
    # A path "/en/7" has the directory prefixes "", "/" and "/en/".
    expressions = (
        places.withColumn("suffix", F.explode(suffixes))
        .withColumn("folder", F.explode(F.array_distinct(folders)))
        .withColumn("short", short_hash(F.col("suffix"), F.col("folder")))
    )
    index = rules.where("verdict IS NOT NULL AND host IS NOT NULL AND path IS NOT NULL").select(
        short_hash(F.col("host"), directory(F.col("path"))).alias("short"),
        F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"),
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_size"),
        F.length("path").alias("path_size"),
        F.col("verdict").alias("says"),
    ).distinct()
    reached = F.expr("concat_ws('\n', suffix, substring(path, 1, path_size))")
    rank = F.struct(
        (F.col("host_size") + F.col("path_size")).alias("size"), "host_size", (F.col("says") == "block").alias("blocks"),
        "rule", "says",
    )
    decided = (
        expressions.join(index, "short")
        .where(F.sha2(reached, 256) == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.says").alias("verdict"))
    )
    return named.join(decided, ["host", "path"], "left").select(
        *[named[c] for c in named.columns], "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def short_hash(host: Column, folder: Column) -> Column:
    """Thirty-two bits of the expression's hash: enough to find candidates, confirmed by the digest."""
    return F.xxhash64(host, folder).bitwiseAND(F.lit(0xFFFFFFFF))
