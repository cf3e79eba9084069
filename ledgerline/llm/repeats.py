"""Remove passages that repeat text of earlier documents.

A byte goes if it lies in a string of ``LENGTH`` bytes that also occurs in a
document with a smaller id. Documents are cut into batches in id order, and the
places where such strings start are indexed like suffixes:

1. Documents whose whole text an earlier one has go without further search.
   Each string of ``LENGTH`` bytes is represented by the smallest hash among the
   ``SEED`` byte strings inside it. Strings whose representative occurs once in
   the corpus cannot repeat and are left out, which spares most of the text.
2. The rest of a batch becomes a suffix array: its places sorted by their first
   ``LENGTH`` bytes, as 64-bit hashes.
3. Ranges of hashes are worked on in parallel. In each, a new batch's array is
   scanned against the levels of an index that holds all earlier batches; then
   it becomes a level itself, and levels of like size are merged, so that n
   batches make about log n levels.
4. One bit for each place goes back to the batch, which cuts its texts.

Batches and ranges meet in shuffles of packed arrays; a batch derives its array
again rather than have it sent back. A string that very many
documents share is one entry in each batch, so no task gets more for it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
SEED = 24
#: Text of a batch in bytes, about; a batch is worked on in memory.
BATCH_BYTES = 6_000_000
#: Text bytes for which there is one range of hashes.
RANGE_BYTES = 24_000_000

#: Bits kept of a representative; a chance match only means more places to look at.
KEY_BITS = 48

#: Arrays of one batch in one range of hashes. ``kind`` tells the step that made them.
PACKED = "batch long, part int, kind string, found binary, texts binary"
SPANS = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def pack(values: np.ndarray) -> bytes:
    """Sorted numbers as compressed differences."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that :func:`pack` was given."""
    count = int.from_bytes(packed[:8], "little")
    if not count:
        return np.empty(0, np.uint64)
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * count, codec="zstd"), np.uint8).reshape(8, count)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _join(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
    """Hashes of strings made of one at each place and another ``gap`` bytes on."""
    count = len(right) - gap
    mixed = left[:count] * np.uint64(0x9E3779B97F4A7C15) + right[gap:]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


class Strings:
    """Hashes of all strings of ``LENGTH`` bytes in a text, and their representatives."""

    def __init__(self, text: bytes):
        self.count = max(0, len(text) - LENGTH + 1)
        if not self.count:
            self.keys, self.runs = np.empty(0, np.uint64), np.empty(0, np.int64)
            return
        one = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        self.two = _join(one, one, 1)
        four = _join(self.two, self.two, 2)
        eight = _join(four, four, 4)
        self.sixteen = _join(eight, eight, 8)
        low = _join(self.sixteen, eight, 16)
        span, window = 1, LENGTH - SEED + 1
        while 2 * span <= window:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if span < window:
            low = np.minimum(low[: span - window], low[window - span :])
        starts = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
        #: Representatives of runs of neighbouring strings, and the lengths of the runs.
        self.keys, self.runs = low[starts] >> np.uint64(64 - KEY_BITS), np.diff(starts, append=self.count)

    def hashes(self) -> np.ndarray:
        rest = _join(self.sixteen[32:], self.two[32:], 16)
        return _join(_join(self.sixteen, self.sixteen, 16), np.concatenate([np.zeros(32, np.uint64), rest]), 32)[: self.count]


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known) or not len(values):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _firsts(parts: list[np.ndarray], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values of arrays, the lowest owner of each, and whether another owner has it too."""
    values = np.concatenate([np.empty(0, np.uint64), *parts])
    owner = np.repeat(owners.astype(np.int32), [len(p) for p in parts])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    if not len(starts):
        return values, owner, np.empty(0, bool)
    first = np.minimum.reduceat(owner, starts)
    return values[starts], first, np.maximum.reduceat(owner, starts) > first


def _rows(batch: int, kind: str, ranges: int, bits: int, values: np.ndarray, texts: np.ndarray) -> pd.DataFrame:
    """A batch's sorted values of so many bits, and hashes of its texts, by range."""
    edges = [(i << bits) // ranges for i in range(1, ranges)], [(i << 64) // ranges for i in range(1, ranges)]
    cut = [np.split(v, np.searchsorted(v, np.array(e, np.uint64))) for v, e in zip((values, texts), edges)]
    rows = [(batch, i, kind, pack(v), pack(t)) for i, (v, t) in enumerate(zip(*cut))]
    return pd.DataFrame(rows, columns=["batch", "part", "kind", "found", "texts"])


def _text_hashes(texts: pd.Series) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))


def _representatives(ranges: int):
    def representatives(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        """Representatives of the batch's strings, and hashes of its whole texts."""
        found = np.unique(np.concatenate([np.unique(Strings(t).keys) for t in texts["text"]]))
        return _rows(key[0], "repeated", ranges, KEY_BITS, found, np.unique(_text_hashes(texts["text"])))

    return representatives


def _repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """Of each batch, the representatives that another one has too, and the texts of earlier ones."""
    rows, index, copied = rows.sort_values("batch"), Levels(), []
    arrays = [unpack(p) for p in rows["found"]]
    everything = np.sort(np.concatenate(arrays))
    repeated = everything[1:][everything[1:] == everything[:-1]]
    for texts in map(unpack, rows["texts"]):
        known = index.scan(texts)
        copied.append(pack(texts[known]))
        index.add(texts[~known])
    return rows.assign(found=[pack(a[_member(a, repeated)]) for a in arrays], texts=copied)


class Batch:
    """A batch's documents in id order and the sorted array of its strings that may repeat."""

    def __init__(self, texts: pd.DataFrame, repeated: pd.DataFrame):
        texts = texts.sort_values("doc_id", kind="stable")
        self.ids, self.texts = texts["doc_id"].tolist(), texts["text"].tolist()
        #: Rows of one id have one rank and do not count as earlier than each other.
        self.ranks = texts["doc_id"].rank(method="dense").to_numpy(np.int64)
        hashed = _text_hashes(texts["text"])
        own, first, _ = _firsts(list(hashed[:, None]), self.ranks)
        earlier = np.sort(np.concatenate([np.empty(0, np.uint64), *map(unpack, repeated["texts"])]))
        #: Documents whose whole text an earlier document has.
        self.copies = _member(hashed, earlier) | (first[np.searchsorted(own, hashed)] < self.ranks)
        strings = [Strings(b"" if copy else t) for t, copy in zip(self.texts, self.copies)]
        shared, _, inside = _firsts([np.unique(s.keys) for s in strings], self.ranks)
        known = np.sort(np.concatenate([shared[inside], *map(unpack, repeated["found"])]))
        self.places, self.hashes = [], []
        for s in strings:
            chosen = _member(s.keys, known)
            places = np.flatnonzero(np.repeat(chosen, s.runs)) if chosen.any() else np.empty(0, np.int64)
            self.places.append(places)
            self.hashes.append(s.hashes()[places] if len(places) else s.keys[:0])
        self.values, self.first, _ = _firsts(self.hashes, self.ranks)


def _suffix_arrays(ranges: int):
    def suffix_arrays(key: tuple, texts: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        return _rows(key[0], "known", ranges, 64, Batch(texts, repeated).values, np.empty(0, np.uint64))

    return suffix_arrays


class Levels:
    """Sorted arrays of like content to one big one, each at least twice the next in size."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def scan(self, batch: np.ndarray) -> np.ndarray:
        """Which values of a sorted batch the levels hold."""
        found = np.zeros(len(batch), bool)
        for level in self.levels:
            found |= _member(batch, level)
        return found

    def add(self, batch: np.ndarray) -> None:
        """Make a batch the smallest level, merging levels of like size."""
        self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")
            self.levels.append(merged)


def _scan_batches(rows: pd.DataFrame) -> pd.DataFrame:
    """For each string of each batch, a bit that says whether earlier batches hold it."""
    rows, index, found = rows.sort_values("batch"), Levels(), []
    for packed in rows["found"]:
        values = unpack(packed)
        known = index.scan(values)
        found.append(len(known).to_bytes(8, "little") + np.packbits(known).tobytes())
        index.add(values[~known])
    return rows.assign(found=found)


def _spans(repeated: np.ndarray) -> list[tuple[int, int]]:
    """Runs of bytes covered by strings that start at the given places."""
    if not len(repeated):
        return []
    breaks = np.flatnonzero(np.diff(repeated) > LENGTH)
    starts, lasts = repeated[np.append(0, breaks + 1)], repeated[np.append(breaks, len(repeated) - 1)]
    return list(zip(starts.tolist(), (lasts + LENGTH).tolist()))


def _cut(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """Cut what earlier documents have from the batch's texts."""
    batch = Batch(texts, found[found["kind"] == "repeated"])
    known = [np.empty(0, bool)]
    for bits in found[found["kind"] == "known"].sort_values("part")["found"]:
        known.append(np.unpackbits(np.frombuffer(bits[8:], np.uint8), count=int.from_bytes(bits[:8], "little")).astype(bool))
    known, rows = np.concatenate(known), []
    for doc, text, rank, copy, places, hashes in zip(
        batch.ids, batch.texts, batch.ranks, batch.copies, batch.places, batch.hashes
    ):
        place = np.searchsorted(batch.values, hashes)
        spans = _spans(places[known[place] | (batch.first[place] < rank)])
        if copy and len(text) >= LENGTH:
            spans = [(0, len(text))]
        kept, done = [], 0
        for start, end in spans:
            kept.append(text[done:start])
            done = end
        rows.append((doc, len(text), [{"start": s, "end": e} for s, e in spans], b"".join([*kept, text[done:]])))
    return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for each row of ``docs(doc_id, text)``.

    ``spans`` are the removed runs of UTF-8 bytes, in order and apart from each
    other; ``kept`` holds the other bytes. Strings are judged on the texts as
    given and never cross documents. Rows of one id do not affect each other.
    Null texts count as empty; rows without an id are kept whole and remove
    nothing elsewhere.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, ranges = -(-size // BATCH_BYTES) or 1, -(-size // RANGE_BYTES) or 1
    cuts = texts.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)] or [0.5], 100 * batches)).first()[0]
    starts = np.unique(np.array(cuts or [0], np.int64))

    @F.pandas_udf("long")
    def batch_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy(np.int64), side="right"))

    named = texts.where("doc_id IS NOT NULL").withColumn("batch", batch_of("doc_id"))
    by_batch = named.groupBy("batch")
    keys = by_batch.applyInPandas(_representatives(ranges), PACKED)
    repeated = keys.groupBy("part").applyInPandas(_repeated, PACKED)
    arrays = by_batch.cogroup(repeated.groupBy("batch")).applyInPandas(_suffix_arrays(ranges), PACKED)
    found = arrays.groupBy("part").applyInPandas(_scan_batches, PACKED)
    cut = by_batch.cogroup(repeated.unionByName(found).groupBy("batch")).applyInPandas(_cut, SPANS)
    unnamed = texts.where("doc_id IS NULL").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"),
        F.col("text").alias("kept"),
    )
    return cut.unionByName(unnamed)
