"""Judging URLs by listed rules, and by what their host's path templates hold.

Rules name a host and the start of a path; the longest that fits decides. They
also serve as labels for the rest. Paths become templates: segments with
digits, and segments that vary as often as the URLs do, turn into wildcards.
The templates of a host form a tree. Branches of one parent with like shares of
blocked URLs are merged. Going down the tree, a branch whose share does not
differ from its parent's beyond chance takes that; one that differs has its
own share, smoothed by the parent's. The tree of all hosts together is gone
down first, so a host without any listed URL is judged by what like templates
hold elsewhere. A template with a share above one half is blocked. All of it
is counting and joining on hosts and templates, so a host with a third of all
pages is a few rows once its templates are counted.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.columns import checkpointed
from riverbed.session import job
from riverbed.sources.tables import read_table

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# Labelled URLs that the parent's share counts for.
SMOOTHING = 4.0
# A branch differs from its parent beyond this many standard errors.
DIFFERS = 2.0
# Branches of one parent are merged if their shares lie in the same of so many equal steps. Steps are those of the arcsine of
# the share's root, on which chance weighs alike for every share.
LIKE_STEPS = 4
# A segment's position is variable if at least this share of a host's URLs have a segment of their own there.
VARIABLE = 0.5


def url_host(url: Column) -> Column:
    """What stands after the first ``://``, up to a slash, question mark or hash, A to Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or NULL; a rule fits its host and all subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def template_shares(templates: DataFrame, tree: list[str], start: str) -> DataFrame:
    """Each template's share of blocked URLs: columns of ``tree``, template, blocked_share.

    ``templates`` has one row per tree and template: ``known`` listed URLs, the
    ``blocked`` among them, and the share that the tree's root begins with in
    column ``start``.
    """
    depths = F.explode(F.sequence(F.lit(1), F.size(F.split("template", "/"))))
    branches = templates.select(*tree, "template", "blocked", "known", depths.alias("depth"))
    branches = branches.withColumn("branch", F.expr("substring_index(template, '/', depth)"))
    counts = branches.groupBy(*tree, "branch", "depth").agg(F.sum("blocked").alias("b"), F.sum("known").alias("n")).where("n > 0")
    place = F.asin(F.sqrt((F.col("b") + 0.5) / (F.col("n") + 1))) / (F.pi() / 2)
    counts = counts.withColumn("parent", F.expr("substring_index(branch, '/', depth - 1)")).withColumn("step", F.floor(place * LIKE_STEPS))
    like = [*tree, "depth", "parent", "step"]
    merged = counts.select(*like, "branch").join(counts.groupBy(*like).agg(F.sum("b").alias("b"), F.sum("n").alias("n")), like)

    def down(share: Column, node: Column) -> Column:
        error = F.sqrt(node["n"] * F.greatest(share * (1 - share), F.lit(0.01)))
        own = (node["b"] + SMOOTHING * share) / (node["n"] + SMOOTHING)
        return F.when(F.abs(node["b"] - node["n"] * share) > DIFFERS * error, own).otherwise(share)

    on_path = branches.select(*tree, "template", "branch", "depth").join(merged.select(*tree, "branch", "depth", "b", "n"), [*tree, "branch", "depth"])
    nodes = on_path.groupBy(*tree, "template").agg(F.sort_array(F.collect_list(F.struct("depth", "b", "n"))).alias("nodes"))
    told = templates.select(*tree, "template", start).join(nodes, [*tree, "template"], "left")
    return told.select(*tree, "template", F.when(F.col("nodes").isNull(), F.col(start)).otherwise(F.aggregate("nodes", F.col(start), down)).alias("blocked_share"))


def judge_urls(pages: DataFrame, url: str, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Add host, path, rule, verdict (``allow`` or ``block``), template and the template's share of blocked URLs.

    Columns of ``pages`` with these names are replaced. NULL URLs have an empty host and
    path, and are judged like any other host's.
    """
    added = ["host", "path", "rule", "verdict", "template", "blocked_share"]
    source = F.col(f"`{url}`")
    rows = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c.lower() not in added),
                        url_host(source).alias("host"), url_path(source).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    rows = rows.withColumn("listed", verdicts[F.col("rule")])
    # Digits first: this makes few templates of many paths, in every task before the shuffle.
    rows = rows.withColumn("shape", F.regexp_replace("path", r"[^/]*[0-9][^/]*", "*"))

    shapes = rows.groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.count_if(F.col("listed") == "block").alias("blocked"), F.count("listed").alias("known"))
    parts = shapes.select("host", "shape", "urls", F.posexplode(F.split("shape", "/")).alias("place", "segment"))
    values = parts.groupBy("host", "place", "segment").agg(F.sum("urls").alias("urls"))
    variable = values.groupBy("host", "place").agg(
        (F.count_if((F.col("urls") == 1) & (F.col("segment") != "")) >= VARIABLE * F.sum("urls")).alias("variable"),
        F.count("*").alias("kinds")).where("variable and kinds > 2").select("host", "place")
    wild = variable.groupBy("host").agg(F.collect_set("place").alias("wild"))
    shapes = shapes.join(wild, "host", "left").withColumn("template", F.when(F.col("wild").isNull(), F.col("shape")).otherwise(F.array_join(
        F.transform(F.split("shape", "/"), lambda s, i: F.when(F.array_contains("wild", i) & (s != ""), "*").otherwise(s)), "/")))

    # Counted once for all that follows.
    shapes = checkpointed(shapes.select("host", "shape", "template", "blocked", "known"))
    templates = shapes.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("known").alias("known"))
    overall = templates.agg(F.coalesce(F.sum("blocked") / F.nullif(F.sum("known"), F.lit(0)), F.lit(0.0)).alias("overall"))
    anywhere = templates.groupBy("template").agg(F.sum("blocked").alias("blocked"), F.sum("known").alias("known")).join(F.broadcast(overall))
    anywhere = checkpointed(template_shares(anywhere, [], "overall").withColumnRenamed("blocked_share", "elsewhere"))
    shares = template_shares(templates.join(anywhere, "template"), ["host"], "elsewhere")
    judged = shapes.select("host", "shape", "template").join(shares, ["host", "template"])
    return rows.join(judged, ["host", "shape"]).select(
        *(F.col(f"`{c}`") for c in rows.columns if c not in ("listed", "shape")),
        F.coalesce("listed", F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")).alias("verdict"), "template", "blocked_share")


@job
def judged_urls_query(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL with the rule that fits it and the verdict."""
    judged = judge_urls(read_table(spark, root, "pages", ["page_id", "url"]), "url")
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")
