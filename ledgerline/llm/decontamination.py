"""Find benchmark items inside documents.

A window as long as an item slides over each document. Windows are compared
with items by SimHash: fingerprints are cut into blocks, and an item is looked
up wherever one of its blocks lies near the window's, which finds every item
within the radius. Candidates are then verified by their exact weighted
similarity on five-word shingles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import runs

WIDTH = 5
SIMILARITY = 0.8
#: Most bits in which the fingerprints of a window and an item may differ. Texts
#: of similarity 0.8 differ in 10 of 64 bits on average, 23 is four deviations more.
RADIUS = 23
#: Words of items searched for at a time; their index is broadcast and takes at most
#: about 100 bytes a word. More items are searched for in further passes.
WORDS_PER_PASS = 1_000_000
BLOCKS = 4
MATCHES = "array<struct<item_id: long, similarity: double, first_word: long, words: long>>"


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of all words, lower-cased in A-Z."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(hashed: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Hashes of every run of ``width`` words; shorter texts have none."""
    count = max(0, len(hashed) - width + 1)
    mixed = np.zeros(count, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashed[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _bits(hashes: np.ndarray) -> np.ndarray:
    view = np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(view, axis=1, bitorder="little").astype(np.int32)


class ItemIndex:
    """Shingles, sizes and block tables of a set of benchmark items."""

    def __init__(self, items: list[tuple[int, str | None]]):
        words = [(i, word_hashes((t or "").encode())) for i, t in items]
        #: Items under ``WIDTH`` words: by number of words, the hash of all of them.
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, own in words:
            if 0 < len(own) < WIDTH:
                same = self.short.setdefault(len(own), {})
                same.setdefault(int(shingles(own, len(own))[0]), []).append(item)
        hashed = [(i, shingles(own)) for i, own in words if len(own) >= WIDTH]
        self.ids = [i for i, _ in hashed]
        self.shingles = [np.unique(h, return_counts=True) for _, h in hashed]
        self.sizes = np.array([len(h) for _, h in hashed], np.int64)
        self.known = np.unique(np.concatenate([h for _, h in hashed] or [np.empty(0, np.uint64)]))
        majority = [np.packbits(2 * _bits(h).sum(axis=0) > len(h), bitorder="little") for _, h in hashed]
        self.prints = np.array(majority, np.uint8).reshape(-1, 8).view("<u8").ravel()
        self.blocks: dict[int, list[tuple[np.ndarray, list[np.ndarray]]]] = {}
        for size in np.unique(self.sizes):
            members = np.flatnonzero(self.sizes == size)
            self.blocks[int(size)] = [self._table(members, b) for b in range(BLOCKS)]
        #: The sizes of the items that hold each known shingle, one shingle after the other.
        pairs = [np.stack([np.searchsorted(self.known, h), np.full(len(h), len(h))]) for _, h in hashed]
        shingle, self.holders = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), np.int64)
        self.first_holder = np.searchsorted(shingle, np.arange(len(self.known) + 1))

    def _table(self, members: np.ndarray, block: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """The distinct values of one block, and the items that hold each."""
        values, place = np.unique(self.prints.view("<u2").reshape(-1, 4)[members, block], return_inverse=True)
        return values, [members[place == i] for i in range(len(values))]

    def near(self, size: int, fingerprint: np.uint64) -> list[int]:
        """Every item of ``size`` shingles within ``RADIUS`` bits of ``fingerprint``.

        Of the blocks of two such fingerprints one at least differs in no more
        than ``RADIUS // BLOCKS`` bits.
        """
        own, found = np.array([fingerprint], "<u8").view("<u2"), []
        for value, (values, members) in zip(own, self.blocks[size]):
            found += [members[i] for i in np.flatnonzero(np.bitwise_count(values ^ value) <= RADIUS // BLOCKS)]
        if not found:
            return []
        items = np.unique(np.concatenate(found))
        return items[np.bitwise_count(self.prints[items] ^ fingerprint) <= RADIUS].tolist()

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Shared over all shingles, each counted as often as it occurs."""
        values, counts = self.shingles[item]
        own, own_counts = np.unique(window, return_counts=True)
        _, a, b = np.intersect1d(values, own, assume_unique=True, return_indices=True)
        shared = np.minimum(counts[a], own_counts[b]).sum()
        return float(shared / (counts.sum() + own_counts.sum() - shared))

    def matches(self, text: bytes) -> list[tuple[int, float, int, int]]:
        """Best window of each item found in ``text``: item, similarity, first word, words."""
        words = word_hashes(text)
        return self._short_matches(words) + self._long_matches(shingles(words))

    def _short_matches(self, words: np.ndarray) -> list[tuple[int, float, int, int]]:
        """Items under ``WIDTH`` words, by their whole word sequence."""
        found = []
        for width, items in self.short.items():
            sequences = shingles(words, width)
            for place in np.flatnonzero(np.isin(sequences, np.fromiter(items, np.uint64, len(items)))).tolist():
                found += [(item, 1.0, place, width) for item in items[int(sequences[place])]]
        return list({match[0]: match for match in reversed(found)}.values())

    def _long_matches(self, hashes: np.ndarray) -> list[tuple[int, float, int, int]]:
        if not len(hashes) or not len(self.known):
            return []
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hits = np.flatnonzero(self.known[place] == hashes)
        if not len(hits):
            return []
        best: dict[int, tuple[float, int, int]] = {}
        first = self.first_holder[place[hits]]
        holders = self.first_holder[place[hits] + 1] - first
        sizes, places = self.holders[runs(first, holders)], np.repeat(hits, holders)
        for size in np.unique(sizes).tolist():
            held = places[sizes == size]
            # Without so many shingles of items of its size a window cannot pass the last check.
            span = min(size, len(hashes))
            least = SIMILARITY * (size + span) / (1 + SIMILARITY) - 1e-9
            if len(held) < least:
                continue
            shared = np.zeros(len(hashes) + 1, np.int64)
            shared[held + 1] = 1
            shared = np.cumsum(shared)
            for start in np.flatnonzero(shared[span:] - shared[:-span] >= least).tolist():
                window = hashes[start : start + span]
                fingerprint = np.packbits(2 * _bits(window).sum(axis=0) > span, bitorder="little").view("<u8")[0]
                for item in self.near(size, fingerprint):
                    similarity = self.similarity(item, window)
                    if similarity >= SIMILARITY and similarity > best.get(item, (0.0,))[0]:
                        best[item] = similarity, start, span + WIDTH - 1
        return [(self.ids[item], *found) for item, found in best.items()]


def _search(index: Broadcast):
    @F.pandas_udf(MATCHES)
    def search(texts: pd.Series) -> pd.Series:
        columns = ("item_id", "similarity", "first_word", "words")
        return pd.Series([[dict(zip(columns, m)) for m in index.value.matches(t or b"")] for t in texts])

    return search


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items found in documents, one row per row of ``docs`` and item.

    ``docs(doc_id, text)`` is searched for ``items(item_id, text)``. Returns
    ``doc_id, text_hash, item_id, similarity, first_word, words`` of the best
    window. Words are lower-cased in A-Z. Items under five words are found by
    their whole word sequence. Null and
    empty texts match nothing; repeated items are reported each.
    """
    spark = docs.sparkSession
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    passes = max(1, -(-words // WORDS_PER_PASS))
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in part.select("item_id", "text").collect()]))

        hits = docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            F.explode(_search(index)(F.col("text").cast("binary"))).alias("match"),
        ).select("doc_id", "text_hash", "match.*")
        found = hits if found is None else found.unionByName(hits)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item. Columns are those of ``docs``."""
    found = find_items(docs, items).select(F.col("doc_id").alias("_hit_id"), F.col("text_hash").alias("_hit_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(found["_hit_id"]) & (F.xxhash64(docs["text"]) == found["_hit_hash"])
    return docs.join(found, same, "left_anti")
