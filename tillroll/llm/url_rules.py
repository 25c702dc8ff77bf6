"""Allow and block rules for page addresses.

A rule names a host and the beginning of a path, such as ``example.org`` and ``/es/``. It fits that
host, all its subdomains, and every path that starts with the rule's path. Each address is expanded
into the host-suffix and path-prefix expressions that a rule could equal. Expressions meet the rules in
an equi-join on a short hash prefix; the full digest then confirms the match, and the longest rule
decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host, beginning of the path, and verdict of each rule.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DEFAULT_VERDICT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"://([^/?#]*)([^?#]*)"
_PREFIX_HEX_DIGITS = 8


def rule_table(spark: SparkSession, rules=RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, action string")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """One row per page: page_id, host, path, the longest rule that fits (or null), and the verdict.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. A null address, or one without
    ``://``, has an empty host and path, fits no rule and gets the default verdict. Repeated rows are
    judged one by one. Of rules with equally long text the one with the longer host wins; of one rule
    given with both verdicts, ``block`` does. Rules with a null field or an empty host are ignored.

    Only expressions of a shape that some rule has (number of host labels, length of path) are made, so
    their number follows the rule set and not the length of the addresses.
    """
    usable = (rules.select("host", "path", "action").dropna().where(F.col("host") != "")
              .select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
                      F.length("path").alias("path_length"), _labels(F.col("host")).alias("labels"),
                      "action"))
    shapes = usable.select("labels", "path_length").distinct().sort("labels", "path_length").collect()
    judged = pages.select(F.monotonically_increasing_id().alias("row"), "page_id",
                          host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if not shapes:
        return judged.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                             F.lit(default).alias("verdict"))
    shape_list = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.path_length).alias("path_length"))
                           for s in shapes])
    possible = F.filter(shape_list, lambda s: (s["labels"] <= _labels(F.col("host")))
                        & (s["path_length"] <= F.length("path")))
    expanded = (judged.withColumn("shape", F.explode_outer(possible))
                .withColumn("digest", F.sha2(F.expr(
                    "concat(substring_index(host, '.', -shape.labels), left(path, shape.path_length))"),
                    256)))
    known = usable.withColumn("rule_digest", F.sha2("rule", 256))
    short = [F.substring(name, 1, _PREFIX_HEX_DIGITS) for name in ("digest", "rule_digest")]
    met = expanded.join(known, (short[0] == short[1]) & (F.col("digest") == F.col("rule_digest")), "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(
        F.length("rule").alias("length"), "host_length", "action", "rule")))
    return (met.groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.action", F.lit(default)).alias("verdict")))


def run_judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Judge every address of ``pages`` by the standard rules."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rule_table(spark))
