"""URL filter: rules for hosts and paths, and a tree of path templates per host for all other pages.

Pages that a rule decides are the labels.  The tree of a host groups its paths by template: segments that
vary from page to page become wildcards.  Branches under one parent whose share of blocked labels does not
differ by more than chance are merged, and a template is blocked if its smoothed share is at least a half.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm.storage import read_columns, stored

#: Verdicts by host and path; a rule holds for subdomains too, and the longest that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A level is variable if it has over this many segments with fewer than ``REPEATS`` pages each on average.
VARIETY, REPEATS = 20, 3
#: Labelled pages that the expectation from other hosts counts for.
PRIOR = 4.0
#: Standard errors within which branches count as alike.
ALIKE = 2.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased in A-Z, and path without query and fragment; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, start = rule[:rule.index("/")], rule[rule.index("/"):]
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _shape(path: Column) -> Column:
    """Segments of a path, with ``*`` for those that hold a digit."""
    segments = F.split(F.regexp_replace(path, "^/", ""), "/")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))


def _generalised(shapes: DataFrame) -> DataFrame:
    """Add ``template``: the segments of each shape with variable levels as wildcards, from the root down.

    A branch of up to ``VARIETY`` shapes cannot vary at any level below, so its shapes are templates as they are.
    Only larger branches are followed down, and each level reads nothing but those.
    """
    finished: list[DataFrame] = []
    growing, level = shapes.withColumn("template", F.lit("")), 1
    while True:
        segment = F.element_at("shape", level)
        variety = growing.groupBy("host", "template", segment.alias("segment")).agg(
            F.sum("pages").alias("pages"), F.count("*").alias("size"))
        branches = variety.groupBy("host", "template").agg(
            ((F.count("*") > VARIETY) & (F.sum("pages") < REPEATS * F.count("*"))).alias("variable"),
            (F.sum("size") <= VARIETY).alias("small"))
        rest = F.array_join(F.slice("shape", F.lit(level), F.size("shape")), "/")
        grown = F.when(F.col("small"), rest).when(F.col("variable"), F.lit("*")).otherwise(segment)
        tree = stored(growing.join(branches, ["host", "template"]).select(
            *shapes.columns, F.concat("template", F.lit("/"), grown).alias("template"),
            (~F.col("small") & (F.size("shape") > level)).alias("growing")), f"level_{level}")  # or the plan would double with each level
        finished.append(tree.where("not growing").drop("growing"))
        growing, level = tree.where("growing").drop("growing"), level + 1
        if growing.isEmpty():
            return reduce(DataFrame.unionByName, finished)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Verdict on every page's ``url``.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  A null url or one without ``://`` has an
    empty host and path and is judged with its like.  Returns ``page_id``, ``host``, ``path``, ``rule`` (null
    if none fits), ``verdict`` (``allow`` or ``block``), ``template`` and ``blocked_share``, the smoothed share
    that decides where no rule does.  Templates without any label take the share of the same template on
    other hosts, then that of all pages; without labels at all nothing is blocked.
    """
    host, path = host_and_path(F.col("url"))
    verdict = F.lit(None).cast("string")
    for rule, what in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(what)).otherwise(verdict)
    seen = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumns({"ruled": verdict, "shape": _shape(F.col("path"))})
    shapes = seen.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("ruled").alias("labels"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    tree = _generalised(stored(shapes, "shapes"))

    sums = [F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked")]
    total = tree.agg(*sums).first()
    usual = total["blocked"] / total["labels"] if total["labels"] else 0.0
    everywhere = tree.groupBy("template").agg(*sums).select(
        "template", ((F.col("blocked") + PRIOR * usual) / (F.col("labels") + PRIOR)).alias("expected"))
    parent = F.regexp_replace("template", "/[^/]*$", "")
    branches = tree.groupBy("host", "template").agg(*sums).withColumn("parent", parent).join(everywhere, "template")
    rate = F.col("blocked") / F.col("labels")
    pooled = branches.where("labels > 0").groupBy("host", "parent").agg(
        F.sum("labels").alias("all_labels"), F.sum("blocked").alias("all_blocked"))
    share = F.col("all_blocked") / F.col("all_labels")
    alike = F.abs(rate - share) <= ALIKE * F.sqrt((share * (1 - share) + 0.25 / F.col("all_labels")) / F.col("labels"))
    merged = branches.join(pooled, ["host", "parent"], "left").withColumn("alike", (F.col("labels") > 0) & alike)
    labels, blocked = (F.when(F.col("alike"), F.col(f"all_{c}")).otherwise(F.col(c)) for c in ("labels", "blocked"))
    purity = merged.select("host", "template", ((blocked + PRIOR * F.col("expected")) / (labels + PRIOR)).alias("blocked_share"))
    verdicts = tree.select("host", "shape", "template").join(purity, ["host", "template"])
    return seen.join(verdicts, ["host", "shape"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("blocked_share") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
        "template", "blocked_share")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL verdicts on the ``pages`` table."""
    return judge_urls(read_columns(spark, data_dir, "pages", "page_id", "url"))
