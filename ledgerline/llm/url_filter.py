"""Judge URLs by rules and by a tree of path templates.

Rules name a host (with its subdomains) and the start of a path. URLs that no
rule covers are judged by the templates of their host: variable path segments
become wildcards, sibling branches whose labelled purity does not differ
statistically are merged, and templates whose smoothed purity is too low are
rejected. The labels come from the pages that the rules decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Every template starts with so many pages of this purity; one without labels passes.
PRIOR_PAGES = 5.0
PRIOR_PURITY = 0.5
#: Branches merge if their purity is within so many standard errors of their parent's.
MERGE_ERRORS = 2.0
#: Templates with a smaller share of allowed pages are rejected.
LEAST_PURITY = 0.5


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The rule that decides a URL, as struct of verdict and rule; null if none fits.

    ``rules`` are ``(verdict, "host/path")``. Of several that fit the longest wins.
    """
    decided = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        decided.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*decided, F.lit(None).cast("struct<verdict: string, rule: string>"))


def template(path: Column) -> Column:
    """The segments of a path with variable ones as ``*``.

    Numbers, dates, long hexadecimal ids and slugs of several words vary from
    page to page; a file ending is kept.
    """
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    variable = r"^(?:[0-9][0-9._-]*|[0-9a-fA-F-]{12,}|[^.]*[-_][^.]*[-_][^.]*)(?=$|\.[a-zA-Z0-9]+$)"
    return F.transform(parts, lambda x: F.regexp_replace(x, variable, "*"))


def merge_branches(templates: DataFrame) -> DataFrame:
    """Add ``merged``: the template with statistically like branches as one wildcard.

    ``templates`` has ``host, template, pages, labelled, allowed``. From the
    root down, a branch whose purity lies within the sampling error of all
    branches beside it loses its name to ``*``. Unlabelled branches keep theirs,
    as nothing shows that they are alike. A template alone in its branch has
    nothing to merge with and is finished, so the rounds end with the deepest
    fork of a tree and not with the longest path.
    """
    parent = ["host", "merged"]
    growing = cut_lineage(templates.withColumn("merged", F.array().cast("array<string>")))
    finished, depth = growing.limit(0), 0
    while True:
        forks = growing.groupBy(*parent).agg(F.count("*").alias("beside"))
        growing = cut_lineage(growing.join(forks, parent).withColumn("branch", F.get("template", F.lit(depth))))
        ends = (F.col("beside") == 1) | (F.size("template") <= depth)
        rest = F.slice("template", depth + 1, F.greatest(F.size("template") - depth, F.lit(0)))
        finished = finished.unionByName(
            growing.where(ends).withColumn("merged", F.concat("merged", rest)).drop("beside", "branch")
        )
        # Templates that end here still count among those beside the others.
        branches, growing = growing, growing.where(~ends)
        if growing.isEmpty():
            return finished
        branches = branches.groupBy(*parent, "branch").agg(F.sum("labelled").alias("seen"), F.sum("allowed").alias("good"))
        all_of_parent = branches.groupBy(*parent).agg(F.sum("seen").alias("all_seen"), F.sum("good").alias("all_good"))
        share = F.try_divide("all_good", "all_seen")
        error = F.sqrt(F.try_divide(share * (1 - share), F.col("seen")))
        alike = F.coalesce(F.abs(F.try_divide("good", "seen") - share) <= MERGE_ERRORS * error, F.lit(False))
        named = branches.join(all_of_parent, parent).select(
            *parent, "branch", F.when(alike, F.lit("*")).otherwise(F.col("branch")).alias("name")
        )
        growing = growing.join(named, [*parent, "branch"]).withColumn("merged", F.concat("merged", F.array("name")))
        growing, depth = growing.drop("beside", "branch", "name"), depth + 1


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, template, purity, verdict`` of every page.

    ``rule`` is null where no rule decides; the verdict then is ``block`` for
    templates of less than ``LEAST_PURITY``, else ``allow``. ``purity`` is the
    smoothed share of allowed pages under the page's merged template. Null URLs
    and those without ``://`` have an empty host and path and form one template.
    """
    judged = pages.select("page_id", host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = judged.select(
        "*", longest_rule(F.col("host"), F.col("path"), rules).alias("ruled"), template(F.col("path")).alias("template")
    )
    labelled, allowed = F.count("ruled.verdict"), F.count_if(F.col("ruled.verdict") == "allow")
    templates = judged.groupBy("host", "template").agg(
        F.count("*").alias("pages"), labelled.alias("labelled"), allowed.alias("allowed")
    )
    merged = merge_branches(templates)
    purity = (
        merged.groupBy("host", "merged")
        .agg(F.sum("labelled").alias("seen"), F.sum("allowed").alias("good"))
        .select(
            "host",
            "merged",
            ((F.col("good") + PRIOR_PAGES * PRIOR_PURITY) / (F.col("seen") + PRIOR_PAGES)).alias("purity"),
        )
    )
    known = merged.select("host", "template", "merged").join(purity, ["host", "merged"])
    return judged.join(known, ["host", "template"]).select(
        "page_id",
        "host",
        "path",
        F.col("ruled.rule").alias("rule"),
        F.concat(F.lit("/"), F.array_join("merged", "/")).alias("template"),
        "purity",
        F.coalesce("ruled.verdict", F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")).alias("verdict"),
    )
