"""URL filters: explicit rules first, then a tree of path templates per host.

URLs that a rule decides are the labelled ones. The tree grows folder by folder, along all branches. Below one
template, folders whose names vary (they hold digits, or very many names stand side by side) and folders with many
pages are compared by their shares of blocked pages: those that are statistically alike become one wildcard, and
there are as many wildcards as there are different shares. Folders without any label are kept apart from labelled
ones, so a clean section is never blocked for what is known of its neighbours. URLs that no rule decides are
blocked if most pages of their template are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart import runtime
from gridmart.operators import star

BLOCK, ALLOW = "block", "allow"
# A template is rejected from this share of blocked pages on, with PRIOR_PAGES half-blocked pages added.
MAX_PURITY = 0.8
PRIOR_PAGES = 2.0
# Folders with a name of their own are merged from so many pages on; shares differ from so many errors on.
MIN_PAGES = 20
SURE_ERRORS = 2.0
# So many names side by side are values (users, titles), not sections.
MANY_NAMES = 100
# Stand for merged folders with and without labels. Where shares differ, "+" and "-" follow for higher and lower ones.
MERGED, UNLABELLED = "*", "?"


class Rule(NamedTuple):
    """Verdict for a host with its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _by_rules(rules: list[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits the columns ``host`` and ``path``, else NULL."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(
            rule.path)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def _merged_names(folders: DataFrame) -> DataFrame:
    """``(host, template, folder, name, alone)``: what each folder below a template is called in the tree.

    Comparable folders start as one group. Those that surely differ from their group's share leave it for a group
    of higher or of lower shares, until all that are left together are alike. ``alone`` marks folders of one page.
    """
    keys = ["host", "template"]
    rows = folders.groupBy(*keys, "folder").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("ruled").alias("ruled"), F.sum("blocked").alias("blocked"))
    rows = runtime.cut_lineage(rows)
    crowded = rows.groupBy(*keys).agg((F.count(F.lit(1)) >= MANY_NAMES).alias("crowded"))
    comparable = F.col("crowded") | F.col("folder").rlike("[0-9]") | (F.col("pages") >= MIN_PAGES)
    rows = rows.join(crowded, keys).withColumn(
        "group", F.when(comparable, F.when(F.col("ruled") > 0, MERGED).otherwise(UNLABELLED))).drop("crowded", "ruled")
    smoothed = (F.col("all_blocked") + PRIOR_PAGES / 2) / (F.col("all_pages") + PRIOR_PAGES)
    error = F.sqrt(smoothed * (1 - smoothed) / F.col("pages"))
    gap = F.col("blocked") / F.col("pages") - F.col("all_blocked") / F.col("all_pages")
    side = F.when(gap > SURE_ERRORS * error, "+").when(gap < -SURE_ERRORS * error, "-").otherwise("")
    while True:
        rows = runtime.cut_lineage(rows)
        groups = rows.filter("group is not null").groupBy(*keys, "group").agg(
            F.sum("pages").alias("all_pages"), F.sum("blocked").alias("all_blocked"), F.count(F.lit(1)).alias("members"))
        placed = runtime.cut_lineage(rows.join(groups, [*keys, "group"], "left").withColumn(
            "side", F.when(F.col("members") > 1, side).otherwise("")))
        if placed.filter("side != ''").isEmpty():
            merged = F.coalesce(F.col("members") > 1, F.lit(False))
            return placed.select(*keys, "folder", F.when(merged, F.col("group")).otherwise(F.col("folder")).alias("name"),
                                 (~merged & (F.col("pages") == 1)).alias("alone"))
        rows = placed.select(*keys, "folder", "pages", "blocked", F.concat("group", "side").alias("group"))


def path_templates(paths: DataFrame) -> DataFrame:
    """``(host, path, blocked, template)`` of distinct paths with ``ruled`` and ``blocked`` as 0 or 1.

    Each pass settles one more folder of all paths at once. A path that is alone in its folder has nothing to merge
    with further down and keeps the names of its other folders.
    """
    parts = F.split("path", "/", -1)
    open_ = paths.withColumns({"folders": F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0))),
                               "template": F.lit(""), "alone": F.lit(False)})
    placed, depth = None, 0
    while True:
        open_ = runtime.cut_lineage(open_)
        inside = (F.size("folders") > depth) & ~F.col("alone")
        rest = F.slice("folders", depth + 1, F.greatest(F.size("folders") - depth, F.lit(0)))
        ended = open_.filter(~inside).select("host", "path", "blocked", F.concat(
            "template", F.lit("/"), F.array_join(F.concat(rest, F.array(F.lit("*"))), "/")).alias("template"))
        placed = placed.unionByName(ended) if placed else ended
        open_ = open_.filter(inside).withColumn("folder", F.get("folders", F.lit(depth))).drop("alone")
        if open_.isEmpty():
            return placed
        names = star.broadcast_if_small(_merged_names(open_))
        open_ = open_.join(names, ["host", "template", "folder"]).withColumn(
            "template", F.concat("template", F.lit("/"), "name")).drop("folder", "name")
        depth += 1


def judge(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``rule`` is the longest rule that fits, NULL if none does; ``verdict`` is the rule's or else the
    template's. ``purity`` is the smoothed share of pages blocked by rules among all different paths of the
    template. NULL URLs and URLs without a host are judged like any other under an empty host; repeated rows
    stay repeated; other columns are ignored.
    """
    host, path = url_parts(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    urls = runtime.cut_lineage(urls.withColumns({"rule": _by_rules(rules, lambda r: r.host + r.path),
                                                 "ruled": _by_rules(rules, lambda r: r.verdict)}))
    paths = urls.select("host", "path", F.col("ruled").isNotNull().cast("int").alias("ruled"),
                        F.col("ruled").eqNullSafe(F.lit(BLOCK)).cast("int").alias("blocked")).distinct()
    placed = runtime.cut_lineage(path_templates(paths))
    purity = (F.sum("blocked") + PRIOR_PAGES / 2) / (F.count(F.lit(1)) + PRIOR_PAGES)
    known = star.broadcast_if_small(placed.groupBy("host", "template").agg(purity.alias("purity")))
    known = runtime.cut_lineage(placed.join(known, ["host", "template"]).select("host", "path", "template", "purity"))
    by_template = F.when(F.col("purity") >= MAX_PURITY, BLOCK).otherwise(ALLOW)
    return urls.join(known, ["host", "path"]).select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("ruled", by_template).alias("verdict"), "template",
        "purity")
