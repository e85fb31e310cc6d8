"""Judging urls by address rules, and by trust and distrust spread over links.

Curated rules decide the urls they fit. For all others, trust flows from hosts
with allowed pages along the links (personalised PageRank), and distrust flows
from hosts with blocked pages against them, to those who link there. A host
with more distrust than trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.common import join_lookup
from panelkit.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
NUMBERED = r"\.[0-9]+(:[0-9]*)?$"
# Second-level domains under which countries register names for anyone.
SECOND_LEVEL = r"^(ac|co|com|edu|firm|gen|gob|gouv|gov|govt|id|ind|info|ltd|me|mil|ne|net|nhs|nom|or|org|plc|sch|web)\.[a-z]{2}$"
# Services that give every customer a name below their own.
HOSTING = (
    "amazonaws.com", "appspot.com", "azurewebsites.net", "blogspot.com", "cloudfront.net", "firebaseapp.com", "github.io",
    "gitlab.io", "herokuapp.com", "livejournal.com", "netlify.app", "pages.dev", "substack.com", "tumblr.com", "typepad.com",
    "vercel.app", "web.app", "weebly.com", "wixsite.com", "wordpress.com",
)
DAMPING = 0.85
TOLERANCE = 1e-4
BLOCK_SHARE = 0.5


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, from a path prefix on.

    ``address`` is the host and the path, such as ``example.org/es/``.
    """

    address: str
    allow: bool

    @property
    def host(self) -> str:
        return self.address.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.address.partition("/")[2]

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` (lower-case A-Z) and ``path``; both empty if the url is null or has no ``://``."""
    def part(n: int) -> Column:
        return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))

    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``rule`` (address of the longest rule that fits, or null) and ``allowed``
    (its decision). A curated list of some hundreds of rules is meant; they
    become one expression."""
    longest_first = sorted(rules, key=lambda r: (-len(r.address), r.allow, r.address))
    none = F.lit(None).cast("struct<rule:string,allowed:boolean>")
    found = F.coalesce(*[F.when(r.fits(), F.struct(F.lit(r.address).alias("rule"), F.lit(r.allow).alias("allowed")))
                         for r in longest_first], none)
    return pages.withColumn("_rule", found).withColumns(
        {"rule": F.col("_rule.rule"), "allowed": F.col("_rule.allowed")}).drop("_rule")


def shared_domain(host: Column) -> Column:
    """Whether unrelated owners have domains below ``host``: top-level domains, second-level ones
    such as ``co.uk``, and hosting services."""
    return ~host.contains(".") | host.rlike(SECOND_LEVEL) | host.isin(*HOSTING)


def host_edges(pages: DataFrame, html: str = "html") -> DataFrame:
    """Links between different hosts: ``src``, ``dst`` and ``links``.

    These are the absolute links in the pages, and one link each way between a
    host and its parent domain, that one and its own parent, and so on, as they usually
    belong to one owner. Domains that unrelated owners share (:func:`shared_domain`) join
    nobody. Numeric addresses have no parents.
    """
    targets = F.regexp_extract_all(F.translate(F.col(html), UPPER, LOWER), F.lit(LINK), 1)
    links = pages.select(F.col("host").alias("src"), F.explode(targets).alias("dst"))
    hosts = pages.select("host").where((F.size(F.split("host", r"\.")) > 2) & ~F.col("host").rlike(NUMBERED)).distinct()
    labels = F.split("host", r"\.")
    chain = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lines = hosts.select(chain.alias("line"))
    parents = lines.select(F.explode(F.arrays_zip(
        F.slice("line", 1, F.size("line") - 1).alias("src"), F.slice("line", 2, F.size("line")).alias("dst")))
        .alias("pair")).select("pair.src", "pair.dst").where(~shared_domain(F.col("dst"))).distinct()
    both = links.unionByName(parents).unionByName(parents.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where("src <> '' and dst <> '' and src <> dst").groupBy("src", "dst").agg(F.count("*").alias("links"))


def spread(spark: SparkSession, edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE,
           damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank for several kinds of mass at once.

    ``edges``: ``kind``, ``src``, ``dst`` and ``share`` (of the source's links);
    ``seeds``: ``kind``, ``host`` and ``mass`` (1 in all for each kind). Returns ``kind``, ``host``, ``mass``
    for all hosts that mass reaches. Steps are repeated until one reaches no further host and
    changes the masses by at most ``tolerance`` in all. Each step is a join and
    a sum with map-side partial sums, so a hub costs its edges, not its square.
    """
    home = seeds.withColumn("mass", F.col("mass") * F.lit(1 - damping))
    mass = seeds
    while True:
        moved = edges.join(mass.withColumnRenamed("host", "src"), ["kind", "src"]).select(
            "kind", F.col("dst").alias("host"), (F.col("mass") * F.col("share") * F.lit(damping)).alias("mass"))
        now = moved.unionByName(home).withColumn("before", F.lit(0.0))
        before = mass.select("kind", "host", F.lit(0.0).alias("mass"), F.col("mass").alias("before"))
        # Written after each step: a lost executor then costs one step, and plans stay small.
        both = materialize(spark, now.unionByName(before).groupBy("kind", "host").agg(
            F.sum("mass").alias("mass"), F.sum("before").alias("before")), "link-mass")
        change, fresh = both.agg(F.sum(F.abs(F.col("mass") - F.col("before"))), F.count_if(F.expr("before = 0 and mass > 0"))).first()
        mass = both.select("kind", "host", "mass")
        if not fresh and (change or 0) <= tolerance:
            return mass


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", html: str = "html",
               block_share: float = BLOCK_SHARE, tolerance: float = TOLERANCE) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict``.

    ``verdict`` is the rule's where one fits. Otherwise a host is blocked when
    distrust makes up more than ``block_share`` of what reached it; a host that
    nothing reaches, or an url without a host, is allowed. Columns of these
    names are replaced.
    """
    spark = pages.sparkSession
    added = ("host", "path", "rule", "allowed", "trust", "distrust", "verdict")
    judged = with_rule(with_address(pages, url), rules)

    hosts = judged.where("host <> ''").groupBy("host").agg(
        F.avg(F.coalesce(F.col("allowed"), F.lit(False)).cast("double")).alias("trust"),
        F.avg(F.coalesce(~F.col("allowed"), F.lit(False)).cast("double")).alias("distrust"))
    kinds = materialize(spark, hosts.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "mass")).where("mass > 0"), "link-seeds")
    totals = kinds.groupBy("kind").agg(F.sum("mass").alias("_total"))
    seeds = kinds.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("mass") / F.col("_total")).alias("mass"))

    links = materialize(spark, host_edges(judged, html), "link-edges")
    ways = links.withColumn("kind", F.lit("trust")).unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links", F.lit("distrust").alias("kind")))
    out_links = ways.groupBy("kind", "src").agg(F.sum("links").alias("_all"))
    edges = materialize(spark, ways.join(out_links, ["kind", "src"]).select(
        "kind", "src", "dst", (F.col("links") / F.col("_all")).alias("share")), "link-shares")

    reached = spread(spark, edges, seeds, tolerance)
    by_host = materialize(spark, reached.groupBy(F.col("host").alias("_host")).agg(*[
        F.sum(F.when(F.col("kind") == k, F.col("mass")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")]),
        "link-hosts")
    rows = judged.drop("trust", "distrust", "verdict")
    rows = join_lookup(rows, by_host, F.col("host") == F.col("_host")).drop("_host").fillna(
        0.0, ["trust", "distrust"])
    blocked = F.coalesce(~F.col("allowed"), F.col("distrust") > (F.col("trust") + F.col("distrust")) * block_share)
    rows = rows.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))
    kept = [c for c in pages.columns if c not in added]
    return rows.select(*kept, *[c for c in added if c != "allowed"])
