"""URLs judged by rules and, where none fits, by a tree of path templates for each host.

The tree is built level by level: segments that look like ids, or that a branch has very many
of, become wildcards. A template's share of blocked pages is counted on the pages that rules decide. Sibling
branches are merged unless their shares differ by more than chance explains, given how many such pages they have.
Shares are drawn towards the host's where pages are few, and templates above a limit are rejected. Where rules decide
no page of a template, nothing speaks against its pages: it merges with none, and they are allowed.

Defined cases: a null URL, or one without ``://``, has an empty host and path; repeated rows
each keep their row; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollflow.llm.common import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
IDENTIFIER = r"^([0-9]+([.][a-z]+)?|[0-9a-fA-F-]{12,}|.*[0-9]{4,}.*)$"
MANY_BRANCHES = 20
FEW_PAGES = 5.0
SMOOTHING = 5.0
CHANCE = 1.96  # standard errors that the shares of two branches of one kind can lie apart
EVEN = 0.5
REJECT_ABOVE = 0.6


@dataclass(frozen=True)
class Rule:
    """Holds for a host and its subdomains, for paths that start with ``path``."""

    action: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url) -> F.Column:
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url) -> F.Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def by_rules(rules: list[Rule], value) -> F.Column:
    """``value(rule)`` of the longest rule that fits the columns ``host`` and ``path``, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        out = F.when(host & F.col("path").startswith(rule.path), F.lit(value(rule))).otherwise(out)
    return out


def path_templates(shapes: DataFrame) -> DataFrame:
    """Each shape (``host``, ``shape``, ``n``, ``blocked``, ``allowed``) with its ``template``."""
    tree = shapes.withColumn("template", F.col("shape"))
    above = lambda level: F.xxhash64(F.slice("template", 1, level)).alias("above")
    steps = F.transform("template", lambda s, i: F.struct(i.alias("level"), above(i), s.alias("segment")))
    while True:
        branches = tree.select("host", "n", F.explode(steps).alias("step")).groupBy("host", "step").agg(F.sum("n").alias("n"))
        wide = stored(
            branches.groupBy("host", "step.level", "step.above")
            .agg(F.count("*").alias("branches"), F.sum("n").alias("pages"))
            .where((F.col("branches") >= MANY_BRANCHES) & (F.col("pages") < FEW_PAGES * F.col("branches")))
            .select("host", "level", "above", F.lit(True).alias("wide")),
            "url-branches",
        )
        # Wildcards bring the branches below them together, so each level waits for those above it.
        level = wide.agg(F.min("level")).first()[0]
        if level is None:
            return tree
        general = F.transform("template", lambda s, i: F.when(F.col("wide") & (i == level), "*").otherwise(s))
        tree = tree.withColumn("above", above(level)).join(wide.where(F.col("level") == level).drop("level"), ["host", "above"], "left")
        tree = stored(tree.withColumn("template", general).drop("wide", "above"), "url-tree")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and
    ``blocked_share``, the template's smoothed share (null where no rule decides any of its pages)."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shown = F.transform(segments, lambda s: F.when(s.rlike(IDENTIFIER), "*").otherwise(s))
    judged = (
        pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .withColumn("rule", by_rules(rules, lambda r: r.name))
        .withColumn("action", by_rules(rules, lambda r: r.action))
        .withColumn("shape", shown)
    )
    shapes = stored(
        judged.groupBy("host", "shape").agg(
            F.count("*").alias("n"),
            F.count_if(F.col("action") == "block").alias("blocked"),
            F.count_if(F.col("action") == "allow").alias("allowed"),
        ),
        "url-shapes",
    )
    sums = [F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")]
    tree = path_templates(shapes)

    share = lambda prior: (F.col("blocked") + SMOOTHING * prior) / (F.col("blocked") + F.col("allowed") + SMOOTHING)
    hosts = shapes.groupBy("host").agg(*sums).select("host", share(F.lit(EVEN)).alias("prior"))
    labelled = F.col("blocked") + F.col("allowed")
    branches = (
        tree.groupBy("host", "template").agg(*sums).where(labelled > 0).join(hosts, "host")
        .withColumn("above", F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0))))
        .withColumn("pages", labelled)
        .withColumn("own", F.col("blocked") / labelled)
    )
    siblings = Window.partitionBy("host", "above").orderBy("own", "template")
    before = lambda c: F.lag(c).over(siblings)
    both = (F.col("blocked") + before("blocked")) / (F.col("pages") + before("pages"))
    error = F.sqrt(both * (1 - both) * (1 / F.col("pages") + 1 / before("pages")))
    apart = F.coalesce(F.col("own") - before("own") > CHANCE * error, F.lit(True))
    merged = Window.partitionBy("host", "above", "branch")
    branches = (
        branches.withColumn("apart", apart.cast("int"))
        .withColumn("branch", F.sum("apart").over(siblings))
        .withColumn("blocked", F.sum("blocked").over(merged))
        .withColumn("allowed", F.sum("allowed").over(merged))
        .select("host", "template", share(F.col("prior")).alias("blocked_share"))
    )
    verdicts = tree.select("host", "shape", "template").join(branches, ["host", "template"], "left")
    by_method = F.when(F.col("blocked_share") > REJECT_ABOVE, "block").otherwise("allow")
    return judged.join(verdicts, ["host", "shape"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("action", by_method).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        "blocked_share",
    )
