"""Allow and block rules for hosts and paths, applied to urls by a sorted sweep.

A rule names a host and the start of a path, and holds for all subdomains too.
With its host written backwards, such as ``ten.elpmaxe.``, everything that a rule
covers starts with the same text and so lies in one interval of the sorted urls.
Intervals are nested or apart. A sweep over urls and rules in one order therefore
needs only a stack: the rules that cover the present position.

Subdomains come between host and path, so there are two sweeps. The first finds the
hosts with rules that cover a url. The second puts each url's path right behind
such a host and finds the rule with the longest path there. The stack is never
higher than a url is long, and urls of one busy host are dealt out over many tasks
by their paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.sorted_ranges import bounds, deal, last_range_of, range_of
from kpiforge.sources.sinks import write_report
from kpiforge.sources.tables import table_path

#: Rules for crawled pages: host, start of the path, verdict.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a url; both are empty if it is null or has no ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _host_key(host: str) -> Column:
    return F.concat(F.reverse(host), F.lit("."))


def _sweep(all_covering: bool):
    """Give each url of a sorted partition its covering prefixes, or only the longest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[str] = []
        for batch in batches:
            rows = [batch.column(name).to_pylist() for name in ("at", "key", "host", "path")]
            taken, found = [], []
            for i, (at, key, host) in enumerate(zip(*rows[:3])):
                while stack and not at.startswith(stack[-1]):
                    stack.pop()
                if host is None:  # a rule
                    if not stack or stack[-1] != key:
                        stack.append(key)
                    continue
                covering = [prefix for prefix in stack if key.startswith(prefix)]
                for prefix in covering if all_covering else covering[-1:]:
                    taken.append(i)
                    found.append(prefix)
            out = batch.select(["host", "path"]).take(pa.array(taken, pa.int64()))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(found, pa.string())], ["host", "path", "prefix"])

    return run


def _covering(urls: DataFrame, prefixes: DataFrame, all_covering: bool) -> DataFrame:
    """Join urls (at, key, host, path) with the prefixes of their keys.

    ``at`` starts with ``key`` and is where the url is sorted; more text behind the key keeps equal keys apart.
    """
    cuts = bounds(urls, "at")
    rules = prefixes.select(
        F.explode(F.sequence(range_of("key", cuts), last_range_of("key", cuts))).alias("range"),
        F.col("key").alias("at"), "key", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"),
    )
    events = urls.select(range_of("at", cuts).alias("range"), "at", "key", "host", "path").union(rules)
    ordered = deal(events, cuts, F.col("at"), F.col("host").asc_nulls_first())
    return ordered.mapInArrow(_sweep(all_covering), "host string, path string, prefix string")


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """Give each row of ``pages`` the verdict of the longest rule that fits its url.

    ``rules`` has the columns host, path and verdict. A rule fits its host and all
    its subdomains if the url's path starts with the rule's. The longest has the most
    code points in host and path together; of equally long ones, that with the longer
    host wins. Of verdicts on the same host and path, the last in alphabetical order
    holds, so block beats allow. A null host or path counts as empty text.

    Returns the id, host, path, rule (host and path, null if none fits) and verdict
    (``default`` if none fits), one row per row of ``pages``, repeated ones included.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(page_id).alias("id"), host.alias("host"), path.alias("path"))
    known = (
        rules.select(F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    )
    at = F.concat(_host_key("host"), "path")
    urls = parts.select("host", "path").distinct().select(at.alias("at"), at.alias("key"), "host", "path")
    hosts = _covering(urls, known.select(_host_key("host").alias("key")).distinct(), all_covering=True)
    behind = F.concat("prefix", "path")
    moved = write_report(pages.sparkSession, hosts.select(
        F.concat(behind, F.lit("\0"), "host").alias("at"), behind.alias("key"), "host", "path"), "url-rules")
    keyed = known.select(at.alias("prefix"), F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("of_host"))
    fitting = _covering(moved, keyed.select(F.col("prefix").alias("key")), all_covering=False).join(keyed, "prefix")
    best = fitting.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("size"), "of_host", "rule", "verdict")).alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        F.col("id").alias(page_id), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of :data:`PAGE_RULES` on the urls of all crawled pages; what no rule fits is allowed."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")), rules)
