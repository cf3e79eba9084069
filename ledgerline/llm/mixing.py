"""Mix document sources to target weights by weighted fair queueing.

Each source sends its documents in a shuffled order, again from the start when
it runs out, up to ``epochs`` times. A document's virtual finish time is the
number of words its source has sent by then, divided by the source's weight.
Taking documents in order of that time until the budget is spent gives each
source its weighted share; what exhausted sources leave goes to the others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that one task puts in order at a time, about.
BLOCK_ROWS = 20_000


def word_count(text: str = "text"):
    """Number of words in a text, separated by ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """Target words of each source: ``source, source_size, weight, target, level``.

    ``sizes(source, source_size)`` has one row per source. Sources take
    ``weights`` in turn, in code point order with null last, and share the sum
    of all sizes. No target exceeds ``epochs`` times its source; the excess is
    shared among the others by weight. ``level`` is the common number of words
    per unit of weight that uncapped sources reach.
    """
    everything = W.partitionBy()
    by_cap = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = (
        sizes.withColumn("place", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * epochs)
        .withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("below", F.sum("cap").over(by_cap.rowsBetween(W.unboundedPreceding, 0)) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(by_cap.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("reach", (F.col("budget") - F.col("below")) / F.col("open"))
    )
    fits = F.when(F.col("reach") * F.col("weight") <= F.col("cap"), F.struct(F.col("below"), F.col("reach")))
    return capped.withColumn("level", F.min(fits).over(everything)["reach"]).select(
        "source",
        "source_size",
        "weight",
        F.least(F.col("level") * F.col("weight"), F.col("cap").cast("double")).alias("target"),
        "level",
        "budget",
    )


def _running(rows: DataFrame, keys: list[str], block: str, order: list, size: str, name: str) -> DataFrame:
    """Running sum of ``size`` within ``keys``, a bounded ``block`` at a time."""
    whole = rows.groupBy(*keys, block).agg(F.sum(size).alias("in_block"))
    before = W.partitionBy(*keys).orderBy(block).rowsBetween(W.unboundedPreceding, 0)
    whole = whole.withColumn("before", F.sum("in_block").over(before) - F.col("in_block")).drop("in_block")
    inside = W.partitionBy(*keys, block).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    return (
        rows.withColumn("inside", F.sum(size).over(inside))
        .join(whole, [*keys, block])
        .withColumn(name, F.col("before") + F.col("inside"))
        .drop("before", "inside")
    )


def mixture(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``. Rows alike in id, source
    and size are one unit and are taken equally often. Returns one row per unit:
    ``doc_id, source, size, rows, source_size, target, copies``. The result
    depends on the rows and ``seed`` only, not on how they are partitioned.
    An empty table gives an empty result; documents without words are never taken.
    """
    units = cut_lineage(
        docs.select("doc_id", "source", word_count().alias("size"))
        .groupBy("doc_id", "source", "size")
        .agg(F.count("*").alias("rows"))
    )
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    targets = cut_lineage(
        source_targets(sizes, weights, epochs).withColumn("queue", F.row_number().over(W.orderBy("source")))
    )
    bits = max(0, math.ceil(math.log2(max(1, units.count()) / BLOCK_ROWS)))
    queued = (
        units.join(targets, units["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("mass", F.col("size") * F.col("rows"))
        .withColumn("shuffled", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 1))
        .withColumn("stretch", F.shiftright("shuffled", 63 - bits) if bits else F.lit(0))
    )
    order = ["shuffled", "doc_id", "size"]
    sent = _running(queued, ["queue"], "stretch", order, "mass", "sent")
    passes = F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    finished = (
        sent.select("*", passes.alias("epoch"))
        .withColumn("finish", (F.col("epoch") * F.col("source_size") + F.col("sent")) / F.col("weight"))
        .withColumn("slot", F.when(F.col("level") > 0, F.floor(F.col("finish") / F.col("level") * 2**bits)).otherwise(0))
    )
    taken = _running(finished.withColumn("all", F.lit(0)), ["all"], "slot", ["finish", "queue", *order, "epoch"], "mass", "spent")
    in_budget = (F.col("spent") <= F.col("budget")) & (F.col("size") > 0)
    return taken.groupBy("doc_id", "source", "size", "rows", "source_size", "target").agg(
        F.sum(in_budget.cast("int")).alias("copies")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with ``epoch`` from 1 (replaced if there is one)."""
    chosen = mixture(docs, weights, epochs, seed).where("copies > 0")
    chosen = chosen.select(
        F.col("doc_id").alias("_mix_id"), F.col("source").alias("_mix_source"), F.col("size").alias("_mix_size"), "copies"
    )
    same = (
        docs["doc_id"].eqNullSafe(chosen["_mix_id"])
        & docs["source"].eqNullSafe(chosen["_mix_source"])
        & (word_count(docs["text"]) == chosen["_mix_size"])
    )
    copies = F.explode(F.sequence(F.lit(1), chosen["copies"].cast("int"))).alias("epoch")
    return docs.join(chosen, same).select(*[docs[c] for c in docs.columns if c != "epoch"], copies)
