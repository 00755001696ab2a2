"""Allow and block rules for URLs, applied by a sorted sweep.

Reversing the labels of a host (``www.example.com`` becomes
``com.example.www.``) turns a host with all its subdomains into an interval of
sorted keys, and intervals are either nested or apart.  Rules and pages are
sorted together by key.  Where an interval begins or ends, a row carries the
stack of rules that are active from there on; every page takes the stack last
seen before it and picks the longest rule whose path fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_RULE = "host string, path string, verdict string"


def url_host(url: str | Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def _stacks(rules: DataFrame) -> DataFrame:
    """Rows ``key, stack``: the rules that are active from each bound of a rule's interval on."""
    hosts = rules.groupBy("host").agg(F.collect_set(F.struct("path", "verdict", "host")).alias("own"))
    prefixes = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: _key(F.slice("labels", 1, n)))
    hosts = hosts.withColumn("labels", _labels(F.col("host"))).withColumn("key", _key(F.col("labels")))
    above = hosts.select(F.col("key").alias("of"), F.explode(prefixes).alias("key")).join(hosts.select("key", "own"), "key")
    nested = above.groupBy("of").agg(
        F.flatten(F.collect_list("own")).alias("inside"), F.flatten(F.collect_list(F.when(F.col("key") != F.col("of"), F.col("own")))).alias("outside")
    )
    # A slash follows the full stop in order and is in no host, so it ends the interval of all subdomains.
    after = F.concat(F.expr("left(of, char_length(of) - 1)"), F.lit("/"))
    return nested.select(F.col("of").alias("key"), F.col("inside").alias("stack")).unionByName(nested.select(after.alias("key"), F.col("outside").alias("stack")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame, default: str = "allow", sweeps: int | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict of the longest rule that fits each URL.

    Rules are ``host, path, verdict``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  The longest host and
    path wins, then the longest host, then the verdict that sorts last
    (``block`` over ``allow``); without a rule it is ``default``.

    Returns one row per input row: ``page_id, host, path, rule`` (host and
    path, or null) and ``verdict``.  Null and malformed URLs have neither host
    nor path and fit no rule.  Pages are dealt evenly over ``sweeps`` sorted
    sweeps (Spark's number of shuffle partitions, if not given) whatever their
    hosts are, and each sweep gets the bounds of all rules.
    """
    spark: SparkSession = pages.sparkSession
    rules = rules if isinstance(rules, DataFrame) else spark.createDataFrame(list(rules), _RULE)
    sweeps = sweeps or int(spark.conf.get("spark.sql.shuffle.partitions"))
    host = url_host(url_col)
    rows = pages.select(
        F.pmod(F.xxhash64(id_col, url_col), F.lit(sweeps)).alias("sweep"), _key(_labels(host)).alias("key"), F.lit(1).alias("kind"),
        F.struct(F.col(id_col).alias("page_id"), host.alias("host"), url_path(url_col).alias("path")).alias("page"),
    )
    bounds = _stacks(rules).select(F.explode(F.expr(f"sequence(0L, {sweeps - 1}L)")).alias("sweep"), "key", F.lit(0).alias("kind"), "stack")
    sweep = Window.partitionBy("sweep").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = rows.unionByName(bounds, allowMissingColumns=True).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).filter("kind = 1")
    fitting = F.filter("stack", lambda rule: F.col("page.path").startswith(rule["path"]))
    ranked = F.transform(fitting, lambda rule: F.struct((F.char_length(rule["host"]) + F.char_length(rule["path"])).alias("n"), F.char_length(rule["host"]).alias("h"),
                                                        rule["verdict"].alias("verdict"), F.concat(rule["host"], rule["path"]).alias("rule")))
    best = active.select("page.*", F.array_max(ranked).alias("best"))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
