"""Pack tokenized documents into training sequences of a fixed length.

Documents are cut at whole sequences; what is left of each is a piece shorter
than a sequence. Packing pieces without cutting them again is the cutting-stock
problem: a pattern says how many pieces of each length share a sequence, and a
linear program finds how often to use each pattern. Patterns are generated as
needed: a knapsack over the program's prices proposes those that would lower
its cost. The program sees only how many pieces have each length, so its size
does not depend on the number of documents. Pieces are then numbered within
their length, and the number alone says which sequence a piece belongs to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import new_work_folder
from . import tokens

CAPACITY = 2048
END_OF_DOCUMENT = 1
#: Lengths are rounded up to this many steps between a power of two and the next.
STEPS = 128
#: The linear program stops this close to its lower bound.
GAP = 0.001
#: Patterns that each knapsack adds to the program at most.
NEW_PATTERNS = 50
#: Pieces that are numbered in one task, about.
BLOCK_ROWS = 1_000_000

PIECES = "start long, length long, ids binary, doc_tokens long"


def tokenize(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut every document's ids into pieces of at most ``capacity``.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty); ``tokenizer`` is the
    path of a byte-level tokenizer file on every machine. Each document ends in
    ``end_id``, so none is without a piece. Returns ``doc_id``, ``start`` (ids
    before the piece), ``length``, ``ids`` (little-endian, four bytes each) and
    ``doc_tokens``. Whole texts are encoded. Repeated rows give repeated pieces.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokens.byte_bpe(tokenizer, False)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in tokens.slices(texts):
                ids, lengths = encode(texts[part])
                ends = np.cumsum(lengths)
                ids = np.insert(ids, ends, end_id).astype("<u4").tobytes()
                lengths = lengths + 1
                pieces = -(-lengths // capacity)
                start = tokens.runs(np.zeros_like(pieces), pieces) * capacity
                total = np.repeat(lengths, pieces)
                length = np.minimum(total - start, capacity)
                stops = np.cumsum(length) * 4
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[part].repeat(pieces).to_numpy(),
                        "start": start,
                        "length": length,
                        "ids": [ids[a:b] for a, b in zip(stops - length * 4, stops)],
                        "doc_tokens": total,
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, {PIECES}")


def rounded(length, capacity: int = CAPACITY):
    """A length rounded up to one of ``STEPS`` steps an octave, at most ``capacity``."""
    step = np.exp2(np.maximum(np.ceil(np.log2(length)) - np.log2(STEPS) - 1, 0)).astype(np.int64)
    return np.minimum(-(-length // step) * step, capacity)


def best_patterns(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each length, the most valuable pattern that holds a piece of it, by a knapsack over all capacities."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, room, side="right")
        worth = value[room - lengths[:fits]] + prices[:fits]
        top = worth.argmax()
        if worth[top] > value[room - 1]:
            value[room], last[room] = worth[top], top
        else:
            value[room], last[room] = value[room - 1], -1
    patterns = np.zeros((len(lengths), len(lengths)))
    room, column = capacity - lengths, np.arange(len(lengths))
    patterns[column, column] = 1
    while (open_ := room > 0).any():
        piece = np.where(open_, last[room], -1)
        taken = piece >= 0
        np.add.at(patterns, (column[taken], piece[taken]), 1)
        room = np.where(taken, room - lengths[piece], np.where(open_, room - 1, 0))
    return patterns


def longest_first(lengths: np.ndarray, left: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """Patterns, and how often to use each, that fill one sequence after the other with the longest pieces that fit."""
    left = left.copy()
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for kind in np.flatnonzero(left)[::-1]:
            pattern[kind] = min(left[kind], room // lengths[kind])
            room -= pattern[kind] * lengths[kind]
        some = pattern > 0
        times = int((left[some] // pattern[some]).min())
        left -= pattern * times
        yield pattern, times


def use_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to use each, as fractions, so that they hold ``counts`` pieces in least sequences.

    Column generation: the revised simplex method on the patterns known so far,
    with new ones from :func:`best_patterns` whenever none of them helps. The
    knapsack takes the mean of the program's prices and of those that gave the
    highest lower bound so far, which keeps them from swinging.
    """
    single = np.diag((capacity // lengths).astype(float))
    known = np.vstack([single, *(pattern for pattern, _ in longest_first(lengths, counts, capacity))])
    basis, inverse = single.copy(), np.diag(1.0 / np.diag(single))
    used = inverse @ counts
    steady = lengths / capacity  # no pattern is worth more than one sequence at these prices
    least = steady @ counts
    for _ in range(200 + 20 * len(lengths)):  # any basis is a whole solution, so a stop costs padding only
        if used.sum() <= (1 + GAP) * least:
            break
        prices = inverse.sum(axis=0)
        gains = known @ prices
        if gains.max() <= 1 + GAP / 4:
            tried = np.maximum((prices + steady) / 2, 0)
            fresh = best_patterns(lengths, tried, capacity)
            worth = max((fresh @ tried).max(), 1e-12)
            if tried @ counts / worth > least:
                least, steady = tried @ counts / worth, tried / worth
            gains = fresh @ prices
            helpful = np.argsort(-gains)[:NEW_PATTERNS]
            known = np.vstack([known[known @ prices > 0.9], fresh[helpful]])
            continue
        entering = known[gains.argmax()]
        change = inverse @ entering
        limits = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        leaving = limits.argmin()
        amount = limits[leaving]
        used = np.maximum(used - amount * change, 0)
        used[leaving] = amount
        basis[leaving] = entering
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
    return basis, used


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    ``histogram`` counts pieces by rounded length. Each row of the result is
    ``size, first, last, sequence, each, slot``: of the pieces of length
    ``size``, those numbered ``first`` to ``last`` (from 0) fill sequences from
    ``sequence`` on, ``each`` to a sequence, in places from ``slot`` on.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), dtype=np.int64)
    left = np.array([histogram[size] for size in lengths.tolist()], dtype=np.int64)
    basis, used = use_patterns(lengths, left, capacity)
    rows, sequence, placed = [], 0, np.zeros_like(left)

    def take(pattern: np.ndarray, times: int) -> None:
        nonlocal sequence
        slot = 0
        for kind in np.flatnonzero(pattern):
            each = int(pattern[kind])
            taken = min(each * times, int(left[kind]))
            if taken:
                first = int(placed[kind])
                rows.append((int(lengths[kind]), first, first + taken - 1, sequence, each, slot))
            left[kind] -= taken
            placed[kind] += taken
            slot += each
        sequence += times

    for pattern, times in zip(basis.astype(np.int64), np.floor(used + 1e-6).astype(np.int64).tolist()):
        if times:
            take(pattern, times)
    for pattern, times in longest_first(lengths, left, capacity):  # what rounding left over
        take(pattern, times)
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there, from 0 and without gaps.

    ``pieces`` needs ``length``, from 1 to ``capacity``; all its columns are
    kept, but those two are replaced. The driver sees one number for each
    length. An empty table stays empty.
    """
    spark = pieces.sparkSession
    folder = new_work_folder(spark, "packing")
    pieces = pieces.drop("sequence_id", "offset")
    pieces.select(F.struct("*").alias("piece")).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces").withColumn("_length", F.col("piece.length"))

    counts = {row["_length"]: row["count"] for row in pieces.groupBy("_length").count().collect()}
    sizes = {length: int(rounded(np.int64(length), capacity)) for length in counts}
    histogram: dict[int, int] = {}
    for length, count in counts.items():
        histogram[sizes[length]] = histogram.get(sizes[length], 0) + count
    size_of = spark.createDataFrame(list(sizes.items()), "_length long, size long")
    places = spark.createDataFrame(
        plan(histogram, capacity), "size long, first long, last long, sequence long, each long, slot long"
    )

    blocks = math.ceil(sum(counts.values()) / BLOCK_ROWS) or 1
    mixed = F.xxhash64("piece")
    sized = pieces.join(F.broadcast(size_of), "_length").withColumn("block", F.pmod(mixed, F.lit(blocks)))
    before = W.partitionBy("size").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    totals = sized.groupBy("size", "block").agg(F.count("*").alias("n"))
    totals = totals.select("size", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # Equal pieces may change places: they are the same row.
    inside = F.row_number().over(W.partitionBy("size", "block").orderBy(mixed, "piece"))
    ranked = sized.withColumn("inside", inside).join(totals, ["size", "block"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("inside") - 1)

    place = (ranked["size"] == places["size"]) & ranked["rank"].between(places["first"], places["last"])
    nth = F.col("rank") - F.col("first")
    seated = ranked.join(F.broadcast(places), place).select(
        "piece",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("slot") + nth % F.col("each")).alias("slot"),
    )
    ahead = W.partitionBy("sequence_id").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("piece.length").over(ahead), F.lit(0)).alias("offset")
    return seated.select("piece", "sequence_id", offset).select("piece.*", "sequence_id", "offset")


def sequences(packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0) -> DataFrame:
    """The training sequences: ``sequence_id``, ``ids`` (little-endian, four bytes each) and ``n_tokens`` before padding.

    ``packed`` is what :func:`pack` returns, with ``ids``. A sequence is padded
    with ``pad_id`` to ``capacity``, unless its length is a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    text = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    whole = packed.groupBy("sequence_id").agg(text.alias("ids"), F.sum("length").alias("n_tokens"))
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), (capacity - F.col("n_tokens")).cast("int")))
    full = F.bit_count("n_tokens") == 1
    return whole.withColumn("ids", F.when(full, F.col("ids")).otherwise(F.concat("ids", padding)))
