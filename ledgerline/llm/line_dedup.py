"""Remove lines that recur across the pages of a site.

Pages are grouped by host. A line's frequency is the share of the host's pages
that hold it; lines above a boilerplate ratio (licence notes, menus, footers)
are dropped from every page of the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Boilerplate lines that may be broadcast (8 bytes each); beyond it they are joined by shuffle.
BROADCAST_LINES = 200_000
#: So many characters of frequent lines may be a copied text; fewer are a menu or a footer.
COPIED_CHARS = 120


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _with_frequent(pages: DataFrame, frequent: DataFrame, host: str) -> DataFrame:
    """``pages`` plus ``_frequent_lines`` of their host (null if it has none)."""
    frequent = frequent.select(F.col("host").alias("_frequent_host"), F.col("lines").alias("_frequent_lines"))
    amount = frequent.agg(F.sum(F.size("_frequent_lines"))).first()[0] or 0
    if amount <= BROADCAST_LINES:
        frequent = F.broadcast(frequent)
    return pages.join(frequent, pages[host].eqNullSafe(frequent["_frequent_host"]), "left").drop("_frequent_host")


def boilerplate_lines(pages: DataFrame, host: str = "source", ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """Lines found on over ``ratio`` of a host's pages: ``host, lines`` (array of hashes).

    Pages with equal text count once, so copies of a page do not make its text
    boilerplate. Nor do near copies: pages with over ``COPIED_CHARS`` characters of
    frequent lines, which are over half of their text, count once for each longest
    such line. A short page that is mostly menu counts in full. A line
    must be on ``min_pages`` pages at least, so that small hosts lose nothing by
    chance. Blank lines never count. A host has at most (lines a page / ratio)
    such lines, which bounds each array.
    """
    line = F.transform(
        F.filter(_lines("text"), lambda x: F.trim(x) != ""),
        lambda x: F.struct(F.length(F.trim(x)).alias("size"), _key(x).alias("key")),
    )
    distinct = cut_lineage(
        pages.select(F.col(host).alias("host"), F.xxhash64("text").alias("page"), F.col("text"))
        .where("text IS NOT NULL")
        .select("host", "page", F.array_distinct(line).alias("lines"))
        .groupBy("host", "page")
        .agg(F.first("lines").alias("lines"))
    )
    totals = cut_lineage(distinct.groupBy("host").agg(F.count("*").alias("pages")))

    def frequent(counts: DataFrame) -> DataFrame:
        counts = counts.where(F.col("on") >= min_pages)
        return cut_lineage(
            counts.join(totals, counts["host"].eqNullSafe(totals["host"]))
            .where(F.col("on") > ratio * F.col("pages"))
            .groupBy(counts["host"])
            .agg(F.collect_list("line").alias("lines"))
        )

    written = distinct.select("host", F.explode("lines.key").alias("line"))
    recurring = frequent(written.groupBy("host", "line").agg(F.count("*").alias("on")))
    held = _with_frequent(distinct, recurring, "host").where("_frequent_lines IS NOT NULL").select(
        "host",
        "page",
        F.aggregate("lines.size", F.lit(0), lambda total, x: total + x).alias("size"),
        F.filter("lines", lambda x: F.array_contains("_frequent_lines", x["key"])).alias("lines"),
    )
    recurring_chars = F.aggregate("lines.size", F.lit(0), lambda total, x: total + x)
    near_copy = (2 * recurring_chars > F.col("size")) & (recurring_chars > COPIED_CHARS)
    counted_as = F.when(near_copy, F.array_max("lines")["key"]).otherwise(F.col("page"))
    told_apart = held.select("host", counted_as.alias("page"), F.explode("lines.key").alias("line")).distinct()
    return frequent(told_apart.groupBy("host", "line").agg(F.count("*").alias("on")))


def drop_boilerplate(pages: DataFrame, host: str = "source", ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``, plus ``lines_dropped``
    (replaced if there is one).

    Null texts stay null, rows of a null host form one group, and every row
    comes back, also if nothing is left of its text.
    """
    joined = _with_frequent(pages, boilerplate_lines(pages, host, ratio, min_pages), host)
    lines = _lines(pages["text"])
    kept = F.filter(lines, lambda x: ~F.array_contains("_frequent_lines", _key(x)))
    cleaned = joined.select(
        *[pages[c] for c in pages.columns],
        F.when(F.col("_frequent_lines").isNotNull() & pages["text"].isNotNull(), kept).alias("_kept_lines"),
        F.size(lines).alias("_all_lines"),
    )
    dropped = F.col("_all_lines") - F.size("_kept_lines")
    changed = F.col("_kept_lines").isNotNull() & (dropped > 0)
    return cleaned.select(
        *[F.when(changed, F.array_join("_kept_lines", "\n")).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in pages.columns],
        F.when(changed, dropped).otherwise(0).alias("_dropped"),
    ).drop("lines_dropped").withColumnRenamed("_dropped", "lines_dropped")
