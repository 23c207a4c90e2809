"""Allow and block lists for URLs, matched by a sorted sweep.

A rule names a host and the start of a path; it covers the host, its
subdomains and every path that starts so.  Written with the host's labels in
reverse (``com.example`` + ``/de/``), everything a rule covers lies in one
interval of the sorted keys, and intervals are nested or apart.  URLs and rules
are sorted together once: where a URL stands, the rules open at the last rule
before it are the only ones that can cover it.

The sweep needs no key to be rare.  Distinct host and path pairs are sorted in
ranges of equal size, and a range starts with the rules that were open at the
end of the one before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.llm.tables import read_corpus, settle
from cargolake.operators.joins import bounded_broadcast

# The rules in force: action, host, start of the path.
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def sort_key(labels: Column, path: Column) -> Column:
    """Host labels in reverse order, a separator that sorts first, and the path."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("\u0001"), path)


def nested_rules(rules: DataFrame) -> DataFrame:
    """(key, open_rules): each rule with itself and the rules around it on the
    same host, longest first.  Of equal rules, ``block`` wins."""
    labels = F.split("host", r"\.")
    keyed = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    keyed = keyed.select(
        sort_key(labels, F.col("path")).alias("key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            F.concat("host", "path").alias("rule"),
            "verdict",
            sort_key(labels, F.col("path")).alias("prefix"),
        ).alias("own"),
        "host",
        "path",
    )
    starts = keyed.select(
        "key", "host", F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))).alias("path")
    )
    around = starts.join(keyed.select("host", "path", "own"), ["host", "path"])
    return around.groupBy("key").agg(F.sort_array(F.collect_list("own"), asc=False).alias("open_rules"))


def judge_addresses(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that covers each distinct (``host``, ``path``).

    ``rules`` has ``verdict``, ``host`` and ``path``.  Returns ``host``,
    ``path``, ``rule`` and ``verdict`` for covered addresses only.  Of two
    rules of one length, that with the longer host wins.
    """
    depth = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("depth")).first()["depth"] or 0
    labels = F.split("host", r"\.")
    # A rule for a host covers its subdomains, so an address is looked up under
    # each host above it that has rules.
    upwards = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(depth, 1)))), lambda n: F.slice(labels, -n, n)
    )
    probes = addresses.select("host", "path", F.explode(upwards).alias("above"))
    probes = probes.withColumn("rule_host", F.array_join("above", "."))
    rule_hosts = rules.select(F.col("host").alias("rule_host")).distinct()
    probes = probes.join(bounded_broadcast(rule_hosts), "rule_host", "left_semi")
    probes = probes.select(sort_key(F.col("above"), F.col("path")).alias("key"), "host", "path")
    empty = F.lit(None).cast("string")
    stops = nested_rules(rules).select("key", empty.alias("host"), empty.alias("path"), "open_rules")
    line = probes.unionByName(stops, allowMissingColumns=True)
    # Rules (null host) sort before the addresses that equal their key.
    ranged = line.repartitionByRange("key", "host", "path").withColumn("part", F.spark_partition_id())
    ranged = settle(ranged, "url-sweep")
    last = ranged.where("open_rules is not null").groupBy("part").agg(F.max_by("open_rules", "key").alias("open_rules"))
    parts = ranged.select("part").distinct().join(last, "part", "left")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.last("open_rules", ignorenulls=True).over(before).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", "host", "path").rowsBetween(Window.unboundedPreceding, 0)
    seen = ranged.withColumn("seen", F.last("open_rules", ignorenulls=True).over(sweep)).where("host is not null")
    covering = F.filter(F.coalesce("seen", "carried"), lambda r: F.col("key").startswith(r["prefix"]))
    hits = seen.join(F.broadcast(carried), "part").select("host", "path", F.get(covering, F.lit(0)).alias("hit"))
    best = hits.where("hit is not null").groupBy("host", "path").agg(F.max("hit").alias("hit"))
    return best.select("host", "path", "hit.rule", "hit.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    URLs that no rule covers get a null ``rule`` and the ``default`` verdict; so
    do null URLs and those without ``://``, whose host and path are empty.
    ``pages`` keeps its other columns, but for columns of the added names.
    """
    host, path = url_parts(F.col("url"))
    placed = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    judged = judge_addresses(placed.select("host", "path").distinct(), rules)
    return placed.join(judged, ["host", "path"], "left").fillna(default, "verdict")


def page_verdicts(spark: SparkSession, data_dir: str, site_rules: Sequence[tuple[str, str, str]] = SITE_RULES) -> DataFrame:
    """Which pages the site rules allow."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(site_rules), "verdict string, host string, path string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "url")
