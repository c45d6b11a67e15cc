"""Judge URLs by rules on host and path prefix.

A rule names a host and the beginning of a path; it fits the host itself and all its
subdomains.  Each URL is expanded into the expressions a rule could have: its host's
suffixes of as many labels, with its path's prefixes of as many characters, as rules have.
Expressions and rules meet on a short prefix of their digest, the full digest then confirms
them, and of the rules that fit a URL the longest decides.  URLs without a rule get the
default verdict.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
lower case; the path goes on up to ``?``, ``#`` or the end.  Null URLs and those without
``://`` have neither, and no rule fits them.  Of rules that are equal but for the verdict,
``block`` wins.  Each place is judged once, however many rows share it, and repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE = "host string, path string, verdict string"
#: Hexadecimal digits of the digest on which expressions and rules are joined.
SHORT = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    # The lazy start ends at the first "://"; without one nothing matches and both are empty.
    parts, url = r"(?s)^.*?://([^/?#]*)([^?#]*)", F.coalesce(url, F.lit(""))
    host, path = F.regexp_extract(url, parts, 1), F.regexp_extract(url, parts, 2)
    return F.translate(host, UPPER, LOWER), path


def digest(host: Column, path: Column) -> Column:
    """A digest of host and path; hosts hold no slash and paths begin with one, so nothing else gives the same text."""
    return F.sha2(F.concat(host, path), 256)


def best_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct host and path, where one does."""
    rules = rules.where("host <> '' and path is not null and verdict is not null").withColumn("digest", digest(F.col("host"), F.col("path")))
    rules = rules.groupBy("digest").agg(F.max_by(F.struct("host", "path", "verdict"), "verdict").alias("r")).select("digest", "r.*")
    # As many rows as rules have pairs of label count and path length: a handful, whatever the number of rules.
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    if not shapes:
        return places.select("host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")).limit(0)
    labels = F.size(F.split("host", r"\."))
    expressions = F.array_compact(
        F.array(
            *(
                F.when((labels >= s["labels"]) & (F.length("path") >= s["length"]), digest(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["length"])))
                for s in shapes
            )
        )
    )
    expanded = places.select("host", "path", F.explode(expressions).alias("full")).withColumn("short", F.substring("full", 1, SHORT))
    keyed = rules.select(F.substring("digest", 1, SHORT).alias("short"), "digest", F.concat("host", "path").alias("rule"), "verdict")
    fits = expanded.join(keyed, "short").where("full = digest")
    longest = F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule"))
    return fits.groupBy("host", "path").agg(longest.alias("r")).select("host", "path", "r.rule", "r.verdict")


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the rule that decides, or null)
    and ``verdict``; columns of these names are replaced."""
    results = {"host", "path", "rule", "verdict"}
    host, path = host_and_path(F.col(url))
    kept = [c for c in pages.columns if c not in results]
    placed = pages.select(*kept, host.alias("host"), path.alias("path"))
    best = best_rules(placed.select("host", "path").distinct(), rules)
    judged = placed.join(best, ["host", "path"], "left")
    return judged.select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict)."""
    return spark.createDataFrame(rules, RULE)
