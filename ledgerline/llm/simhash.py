"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Fingerprints within ``radius`` bits are found by exact comparison of tiles:
blocks of fingerprints that numpy compares with exclusive-or and bit counts,
leaving out tile pairs whose population counts lie further apart than the
radius. Only fingerprints that agree on some slices of their bits, as any two
within the radius do, share a tile, so the work does not grow with the square
of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components

#: Most fingerprints in a tile. A pair of tiles takes about 40 MB to compare.
TILE = 2048
#: Shingle hashes summed at a time, so that long texts need no more memory.
CHUNK = 1 << 18


def shingle_hashes(text: bytes, width: int, seed: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words, repeats included.

    Words are separated by ASCII white space and A-Z are lower-cased. A text
    of fewer words gives one hash of the whole sequence, one without words none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    if len(words) < width:
        return np.array([xxhash.xxh64_intdigest(joined, seed)], np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - width + 1].tolist()
    shingles = [joined[a:b] for a, b in zip(starts, ends[width - 1 :].tolist())]
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(starts))


def simhash(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes`` (none: 0)."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), CHUNK):
        part = np.ascontiguousarray(hashes[start : start + CHUNK]).astype("<u8", copy=False)
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", width: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` plus ``fingerprint``, a signed 64-bit SimHash of column ``text``.

    Null texts and texts without words have fingerprint 0.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(shingle_hashes(t or b"", width, seed)) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.withColumn("fingerprint", fingerprint(F.col(text).cast("binary")))


def stars(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the fingerprints of two tiles as all pairs within ``radius`` would.

    Each group of linked fingerprints becomes a star around one of them, so a
    group of n copies yields n links and not n squared.
    """
    near = np.empty((len(left), len(right)), bool)
    for start in range(0, len(left), 256):
        differing = (left[start : start + 256, None] ^ right[None, :]).view(np.uint64)  # signed counts drop the sign
        near[start : start + 256] = np.bitwise_count(differing) <= radius
    open_rows, open_cols = near.any(axis=1), np.ones(len(right), bool)
    nodes, roots = [], []
    for first in np.flatnonzero(open_rows):
        if not open_rows[first]:
            continue
        rows = np.array([first])
        while len(rows):
            open_rows[rows] = False
            cols = np.flatnonzero(near[rows].any(axis=0) & open_cols)
            open_cols[cols] = False
            nodes += [left[rows], right[cols]]
            roots.append(np.full(len(rows) + len(cols), left[first]))
            rows = np.flatnonzero(near[:, cols].any(axis=1) & open_rows)
    if not nodes:
        return left[:0], left[:0]
    node, root = np.concatenate(nodes), np.concatenate(roots)
    other = node != root
    return node[other], root[other]


def _compare_tiles(radius: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                left = np.asarray(left, np.int64)
                node, root = stars(left, left if right is None else np.asarray(right, np.int64), radius)
                if len(node):
                    yield pd.DataFrame({"node": node, "root": root})

    return compare


def near_links(fingerprints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``(node, root)`` that connect the distinct fingerprints within ``radius`` bits.

    The bits are cut into ``radius + 2`` slices; two fingerprints within the
    radius agree on at least two of them, so each pair meets under a pair of
    slices. A group of more than ``TILE`` fingerprints is cut into tiles of
    like population count, which are paired only if the counts allow a match.
    """
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    slices = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(slices, 2)]
    placed = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("slices", "bits"),
    )
    group = ["slices", "bits"]
    sizes = placed.groupBy(*group).agg(F.count("*").alias("members")).where("members > 1")
    large = F.col("members") > TILE
    tiles = (
        placed.join(sizes, group)
        .withColumn("ones", F.when(large, F.bit_count("fingerprint")).otherwise(-1))
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("members") / TILE)))
        .groupBy(*group, "members", "ones", "part")
        .agg(F.collect_list("fingerprint").alias("left"))
    )
    tiles = cut_lineage(tiles)
    whole = tiles.where(~large).select("left", F.lit(None).cast("array<bigint>").alias("right"))
    # Joined by population count too, so that the tiles of one group are compared in many tasks.
    other = tiles.where(large).select(
        *group,
        F.explode(F.sequence(F.col("ones") - radius, "ones")).alias("ones"),
        F.col("ones").alias("ones2"),
        F.col("part").alias("part2"),
        F.col("left").alias("right"),
    )
    pairs = (
        tiles.where(large)
        .join(other, [*group, "ones"])
        .where("ones2 > ones OR part2 >= part")
        .select("left", "right")
    )
    return whole.unionByName(pairs).mapInPandas(_compare_tiles(radius), "node long, root long").distinct()


def near_duplicate_groups(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, text_hash, fingerprint, group, component_id`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; ``text_hash`` tells rows of one
    ``doc_id`` apart. ``group`` names the group by a fingerprint in it, and
    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at most ``radius``
    bits apart (null only if no row of the group has an id). Texts without
    words share fingerprint 0, which links like any other.
    """
    rows = cut_lineage(
        with_fingerprint(docs.select("doc_id", "text"), width=width).select(
            "doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"
        )
    )
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = cut_lineage(distinct)
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", F.col("root").alias("group"), "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "group", "component_id")


def keep_one_per_group(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id.

    Rows that share that id are told apart by their text, and of equal rows one
    stays; a group without ids keeps one row too. Columns are those of ``docs``.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))
    chosen = near_duplicate_groups(docs, width, radius).groupBy("group").agg(first.alias("first"))
    chosen = chosen.select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_hash").alias("_kept_hash"))
    kept = docs.join(
        chosen, docs["doc_id"].eqNullSafe(chosen["_kept_id"]) & (F.xxhash64(docs["text"]) == chosen["_kept_hash"])
    )
    return kept.dropDuplicates(["_kept_id", "_kept_hash"]).select(*[docs[c] for c in docs.columns])
