"""URL filters: explicit rules first, then a tree of path templates for each host.

Paths of a host form a tree of segments.  Segments that vary (numbers, or a
branch with very many different children) become wildcards, so pages made from
one template meet in one branch.  Sibling branches whose children don't differ
statistically were made alike too, and merge.  So labels also speak for branches
without any of their own.  A template is rejected if its smoothed share of bad
labels is high enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.frames import pick, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK, ALLOW = "block", "allow"

# A branch with more different children than this, and few pages for each, varies.
MANY_CHILDREN, PAGES_FOR_EACH = 20, 5
# Branches are alike if their children differ by no more than chance: chi-square within so
# many standard deviations of its mean.
DEVIATIONS = 2.0
# Smoothing: each page without a label, and so many imagined ones, has this share of bad.
PRIOR_LABELS, PRIOR_BAD = 4.0, 0.1
REJECT_FROM = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (``host/path``) that fits; a rule's host covers its subdomains."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _segment(level: int) -> Column:
    """The path's segment at a level: ``*`` with a digit in it, NULL beyond the end."""
    own = F.get("parts", F.lit(level))
    return F.when(own.rlike("[0-9]"), "*").otherwise(own)


def _wildcards(nodes: DataFrame) -> DataFrame:
    """``host, template`` of the branches with so many different children that these vary."""
    return (nodes.groupBy("host", "template", "segment").agg(F.sum("pages").alias("pages"))
            .groupBy("host", "template").agg(F.count("*").alias("children"), F.sum("pages").alias("pages"))
            .where((F.col("children") > MANY_CHILDREN) & (F.col("pages") < PAGES_FOR_EACH * F.col("children")))
            .select("host", "template", F.lit("*").alias("wildcard")))


def _alike(nodes: DataFrame) -> DataFrame:
    """``host, template, segment`` of the branches that are like their siblings together.

    Their children are spread alike, and so are bad labels, where they have any.  Each
    branch is compared at once with all siblings that have the same commonest child, so
    the work grows with the number of branches, not of pairs.
    """
    branch = ["host", "template", "segment"]
    parent = ["host", "template", "commonest"]
    counts = nodes.groupBy(*branch, F.coalesce("below", F.lit("")).alias("below")).agg(
        *[F.sum(c).alias(c) for c in ("pages", "labels", "bad")])
    totals = written(counts.groupBy(*branch).agg(
        F.max_by("below", F.struct("pages", "below")).alias("commonest"),
        *[F.sum(c).alias(f"branch_{c}") for c in ("pages", "labels", "bad")]), "url-branch-totals")
    parents = totals.groupBy(*parent).agg(
        F.count("*").alias("branches"), *[F.sum(f"branch_{c}").alias(f"all_{c}") for c in ("pages", "labels", "bad")])
    counts = counts.join(totals, branch)
    kinds = counts.groupBy(*parent, "below").agg(F.sum("pages").alias("below_pages"))
    parents = (parents.where("branches > 1")
               .join(kinds.groupBy(*parent).agg((F.count("*") - 1).alias("free")), parent))
    expected = F.col("branch_pages") * F.col("below_pages") / F.col("all_pages")
    # sum((n - e)^2 / e) over all kinds of children is sum(n^2 / e) - branch_pages over those it has.
    spread = (counts.join(kinds, [*parent, "below"]).join(parents, parent)
              .groupBy(*branch, "commonest", "free", *[f"{part}_{c}" for part in ("branch", "all") for c in ("pages", "labels", "bad")])
              .agg((F.sum(F.col("pages") * F.col("pages") / expected) - F.col("branch_pages")).alias("square")))
    share = F.col("all_bad") / F.col("all_labels")
    away = F.abs(F.col("branch_bad") - F.col("branch_labels") * share)
    same_labels = (F.col("branch_labels") == 0) | (
        away <= DEVIATIONS * F.sqrt(F.col("branch_labels") * share * (1 - share)) + 1e-9)
    same_children = F.col("square") <= F.col("free") + DEVIATIONS * F.sqrt(2 * F.col("free")) + 1e-9
    same = spread.where(same_children & same_labels)
    return same.select(*branch, F.concat(F.lit("~"), F.when(F.col("commonest") != "*", F.col("commonest"))
                                         .otherwise("")).alias("merged"))


def _templates(pages: DataFrame) -> DataFrame:
    """``host, path, template`` for each distinct path.

    Works on counts of distinct paths, level by level from the host down.  Paths that
    have ended leave the loop, so deep levels are small.  ``*`` stands for segments that
    vary, ``~`` for branches that merged (with their commonest child, unless that varies).
    """
    nodes = (pages.groupBy("host", "path")
             .agg(F.count("*").alias("pages"), F.count("bad").alias("labels"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
             .withColumns({"parts": F.split("path", "/"), "template": F.lit("")}))
    level, ended = 1, []
    while True:
        nodes = written(nodes, "url-branches")
        done = F.size("parts") <= level
        ended.append(nodes.where(done).select("host", "path", "template"))
        nodes = nodes.where(~done)
        if nodes.isEmpty():
            return reduce(DataFrame.unionAll, ended)
        # What is joined to the paths is written first, so that Spark can split a host that has many.
        nodes = nodes.withColumn("segment", _segment(level))
        wildcards = written(_wildcards(nodes), "url-wildcards")
        nodes = (nodes.join(wildcards, ["host", "template"], "left")
                 .withColumn("segment", F.coalesce("wildcard", "segment")).drop("wildcard")
                 .withColumn("below", _segment(level + 1)))
        alike = written(_alike(nodes), "url-merges")
        nodes = (nodes.join(alike, ["host", "template", "segment"], "left")
                 .select("host", "path", "pages", "labels", "bad", "parts",
                         F.concat("template", F.lit("/"), F.coalesce("merged", "segment")).alias("template")))
        level += 1


def _rejected(labelled: DataFrame) -> DataFrame:
    """``host, template`` of the templates to reject, from ``host, template, bad`` (NULL if unknown)."""
    known = F.count("bad")
    bad = F.coalesce(F.sum("bad"), F.lit(0)) + PRIOR_BAD * (F.count("*") - known + PRIOR_LABELS)
    return (labelled.groupBy("host", "template").agg((bad / (F.count("*") + PRIOR_LABELS)).alias("share"))
            .where(F.col("share") >= REJECT_FROM).select("host", "template"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url", bad_col: str | None = None) -> DataFrame:
    """A verdict for each URL: ``page_id, host, path, rule, verdict, template``.

    ``rules`` are pairs of ``block`` or ``allow`` and a host with a path, like
    ``example.net/en/``; the longest that fits decides.  Other URLs are blocked
    if their path template is rejected.  Its labels are the pages that rules
    decide and, where ``bad_col`` names a column, its 1 (bad) and 0 values.  A
    null URL or one without ``://`` has an empty host and path, and is allowed
    unless its label says otherwise for all such rows.
    """
    wanted = {"page_id": id_col, "url": url_col} | ({"label": bad_col} if bad_col else {})
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    source = pick(pages, **wanted).withColumns({"host": host, "path": path})
    source = source.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).drop("url")
    decisions = {rule: decision for decision, rule in rules}
    said = F.lit(None).cast("string")
    for rule, decision in decisions.items():
        said = F.when(F.col("rule") == rule, decision).otherwise(said)
    bad = F.when(said.isNotNull(), (said == BLOCK).cast("int"))
    if bad_col:
        bad = F.coalesce(F.col("label").cast("int"), bad)
    judged = source.withColumns({"said": said, "bad": bad})
    templates = written(_templates(judged), "url-templates")
    rejected = _rejected(judged.join(templates, ["host", "path"])).withColumn("rejected", F.lit(True))
    rejected = written(rejected, "url-rejections")
    verdicts = templates.join(rejected, ["host", "template"], "left")
    verdict = F.coalesce("said", F.when(F.col("rejected"), BLOCK).otherwise(ALLOW))
    return (judged.join(verdicts, ["host", "path"])
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template"))
