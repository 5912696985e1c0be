"""Judges URLs by rules on host and path.

A rule fits a URL whose host is the rule's host or one of its subdomains and whose path starts
with the rule's path.  Every URL is expanded into host-suffix and path-prefix expressions, only
of the shapes that the rules have.  The expressions meet the rules in an equi-join on a short
hash prefix, the full digest confirms each match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.llm.shared import lower_ascii
from longpanel.sources.local import literal_frame
from longpanel.sources.tables import read_table

#: Rules of the page query: action, host, path.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Hexadecimal digits of a digest that the join compares.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, ``?`` or ``#``, lower-cased in A-Z."""
    return lower_ascii(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """The part behind the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _digest(host: Column, path: Column) -> Column:
    # No host holds a slash, so the two parts cannot run into each other.
    return F.sha2(F.concat(host, F.lit("//"), path), 256)


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Returns ``id_column``, ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    ``rules`` has the columns ``action``, ``host`` and ``path``.  The rule with the longest text
    wins, then the one with the longer host, then ``block``.  URLs that no rule fits, null URLs
    and those without ``://`` get ``default`` and a null rule.  Repeated rows are judged each.
    """
    rules = rules.select(
        "action", lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path")
    ).where((F.col("rule_host") != "") & F.col("rule_path").isNotNull())
    labels = F.size(F.split("rule_host", r"\."))
    # How many labels and path characters rules have: a handful of pairs, whatever their number.
    shapes = rules.select(labels.alias("labels"), F.length("rule_path").alias("chars")).distinct().collect()

    known = rules.select(
        _digest(F.col("rule_host"), F.col("rule_path")).alias("rule_digest"),
        F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("size"),
            F.length("rule_host").alias("host_size"),
            F.col("action").alias("action"),
            F.concat("rule_host", "rule_path").alias("text"),
        ).alias("rule"),
    ).withColumn("rule_key", F.substring("rule_digest", 1, PREFIX_DIGITS))

    host, path = F.col("host"), F.col("path")
    expressions = [
        F.when(
            (F.size(F.split(host, r"\.")) >= shape.labels) & (F.length(path) >= shape.chars),
            _digest(F.substring_index(host, ".", -shape.labels), F.substring(path, 1, shape.chars)),
        )
        for shape in shapes
    ]
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        host_of(F.col(url_column)).alias("host"),
        path_of(F.col(url_column)).alias("path"),
    )
    tried = urls.select("*", F.explode_outer(F.array_compact(F.array(*expressions).cast("array<string>"))).alias("digest"))
    same = (F.substring("digest", 1, PREFIX_DIGITS) == F.col("rule_key")) & (
        F.col("digest") == F.col("rule_digest")
    )
    winner = F.max("rule")
    return (
        tried.join(known, same, "left")
        .groupBy("row")
        .agg(F.first("id").alias(id_column), F.first("host").alias("host"), F.first("path").alias("path"), winner.alias("best"))
        .select(
            id_column,
            "host",
            "path",
            F.col("best.text").alias("rule"),
            F.coalesce("best.action", F.lit(default)).alias("verdict"),
        )
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judges the URL of every page by ``PAGE_RULES``."""
    rules = literal_frame(spark, PAGE_RULES, "action string, host string, path string")
    pages = read_table(spark, sf_dir, "pages").select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    return judge_urls(pages, rules)
