"""Align the tokens of two tokenizers and count, over a corpus, which tokens go together.

Two tokens of a text are linked if no byte offset between them ends a token of
both tokenizers. A pair's count is the number of documents that link it.

There are far more pairs of a document than memory holds, so they are counted
from sorted runs: each task sorts the pairs of a few thousand documents by
first token and deals them into ``PARTS`` compressed runs. A merge of the runs
of one part counts its pairs, in the order of the first token, so the highest
count of each first token is known with them. Reading the same runs again next
to the counts gives every document its share. A part with more than
``MERGE_BYTES`` of runs is merged in several lots, whose counts are added.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_folder
from . import tokens

#: Runs that each task deals its pairs into, by first token.
PARTS = 16
#: Words that each tokenizer remembers, and characters aligned at a time, about.
REMEMBERED_WORDS = 200_000
SLICE_CHARS = 1_000_000
#: Pairs that are sorted together, about.
RUN_PAIRS = 1_000_000
#: Compressed runs that one task merges, about.
MERGE_BYTES = 48 * 2**20
#: Keys of a run that are unpacked at a time.
BLOCK_KEYS = 65_536
#: Above this many links, a group's pairs are counted by distinct token.
LARGE_GROUP = 4096

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


def _pairs(a, b, group_a, group_b, text_of_group) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs of each text, as ``text << 32 | a << 16 | b`` in order, with their number of links."""
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    first_b = np.cumsum(in_b) - in_b
    partners = np.where((in_a * in_b > LARGE_GROUP)[group_a], 0, in_b[group_a])
    first = text_of_group[group_a].astype(np.uint64) << np.uint64(32) | a.astype(np.uint64) << np.uint64(16)
    keys = [np.repeat(first, partners) | b[tokens.runs(first_b[group_a], partners)].astype(np.uint64)]
    keys[0].sort()
    new = np.flatnonzero(np.append(True, keys[0][1:] != keys[0][:-1])[: len(keys[0])])
    links = [np.diff(np.append(new, len(keys[0])))]
    keys[0] = keys[0][new]
    for group in np.flatnonzero(in_a * in_b > LARGE_GROUP):
        left, times = np.unique(first[group_a == group], return_counts=True)
        right, by = np.unique(b[group_b == group].astype(np.uint64), return_counts=True)
        keys.append((left[:, None] | right).ravel())
        links.append((times[:, None] * by).ravel())
    if len(keys) == 1:
        return keys[0], links[0]
    merged, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(merged), np.int64)
    np.add.at(total, place, np.concatenate(links))
    return merged, total


def _group_texts(a, b, group_a, group_b, counts, written: list[str], size_a: int) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``. ``counts`` are the tokens of both kinds in each text."""
    last_a, last_b = (np.append(group[1:] != group[:-1], True) for group in (group_a, group_b))
    # Each token is written with what follows it; the four kinds lie one after the other in ``written``.
    codes = np.concatenate([a + size_a * last_a, b + 2 * size_a + (len(written) // 2 - size_a) * last_b])
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    codes = codes[order].tolist()
    ends = np.cumsum(counts).tolist()
    return ["".join(map(written.__getitem__, codes[x:y]))[:-1] for x, y in zip([0, *ends], ends)]


def _packed_pairs(pairs: np.ndarray) -> bytes:
    """Sorted pairs and their links, compressed byte by byte of equal weight."""
    steps = np.column_stack([np.diff(pairs[:, 0], prepend=np.uint32(0)), pairs[:, 1]]).astype("<u4")
    planes = steps.view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes()) if len(pairs) else b""


def _unpacked_pairs(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    pairs = np.array(planes.T, order="C").view("<u4")
    pairs[:, 0] = np.cumsum(pairs[:, 0], dtype=np.uint32)
    return pairs


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Align both tokenizations of every text.

    ``docs`` needs ``doc_id`` and ``text``; the others are paths of tokenizer
    files on every machine, a byte-level one (A) and a sentence-piece model (B)
    with at most 65,536 ids each. Both read the text with a space before it.
    Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links``, ``groups`` (ids
    as ``a1,a2|b1;a3|b2,b3``) and ``links`` (packed pairs for :func:`count_links`).
    A text that is null, empty or not spelled exactly by its tokens has none.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_bytes, by_pieces = (
            tokens.byte_bpe(byte_tokenizer, True, REMEMBERED_WORDS),
            tokens.piece_bpe(piece_model, REMEMBERED_WORDS),
        )
        size_a, size_b = len(by_bytes.spelling), len(by_pieces.spelling)
        written = [f"{i}{end}" for size, ends in ((size_a, ",|"), (size_b, ",;")) for end in ends for i in range(size)]
        for batch in batches:
            whole = batch["text"].fillna("").tolist()
            for part in tokens.slices(whole, SLICE_CHARS):
                texts = [f" {text}" if text else "" for text in whole[part]]
                a, in_a, right_a = by_bytes.spelled(texts)
                b, in_b, right_b = by_pieces.spelled(texts)
                right = right_a & right_b & (in_a > 0)
                a, b = a[np.repeat(right, in_a)].astype(np.int64), b[np.repeat(right, in_b)].astype(np.int64)
                in_a, in_b = in_a * right, in_b * right
                ends_a, ends_b = np.cumsum(by_bytes.byte_lengths[a]), np.cumsum(by_pieces.byte_lengths[b])
                shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
                group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
                text_of = np.empty(len(shared), np.int64)
                text_of[group_a] = np.repeat(np.arange(len(in_a)), in_a)
                per_group = np.bincount(group_a, minlength=len(shared)) * np.bincount(group_b, minlength=len(shared))
                keys, links = _pairs(a, b, group_a, group_b, text_of)
                pairs = np.column_stack([keys & np.uint64(2**32 - 1), links]).astype("<u4")
                ends = np.searchsorted(keys >> np.uint64(32), np.arange(len(in_a)), side="right")
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[part].to_numpy(),
                        "n_a": in_a,
                        "n_b": in_b,
                        "n_groups": np.bincount(text_of, minlength=len(in_a)),
                        "n_links": np.bincount(text_of, per_group, minlength=len(in_a)).astype(np.int64),
                        "groups": _group_texts(a, b, group_a, group_b, in_a + in_b, written, size_a),
                        "links": [_packed_pairs(pairs[x:y]) for x, y in zip([0, *ends], ends)],
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, {ALIGNED}")


def _packed(values: np.ndarray) -> bytes:
    """An array in as few bytes a value as its highest one needs, compressed."""
    width = np.min_scalar_type(values.max(initial=0))
    return width.char.encode() + zstandard.ZstdCompressor(level=1).compress(values.astype(width).tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), np.dtype(data[:1].decode()))


def _runs(rows: np.ndarray, links: list[np.ndarray]) -> pd.DataFrame:
    """The pairs of some documents, sorted and dealt into one run a part."""
    pairs = np.concatenate(links)
    document = np.repeat(np.arange(len(links), dtype=np.uint64), [len(x) for x in links])
    order = np.argsort(pairs[:, 0].astype(np.uint64) << np.uint64(32) | document)
    keys, document, times = pairs[order, 0], document[order], pairs[order, 1]
    out = []
    for part in range(PARTS):
        own = (keys >> 16) % PARTS == part
        if own.any():
            distinct, held = np.unique(keys[own], return_counts=True)
            steps = [distinct[at : at + BLOCK_KEYS] for at in range(0, len(distinct), BLOCK_KEYS)]
            out.append(
                {
                    "part": part,
                    "keys": [_packed(np.diff(step, prepend=step[:1])) for step in steps],
                    "starts": [int(step[0]) for step in steps],
                    "held": _packed(held),
                    "document": _packed(document[own]),
                    "times": _packed(times[own]),
                    "rows": _packed(rows),
                }
            )
    return pd.DataFrame(out)


def _blocks(keys: list[bytes], starts: list[int], held: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys of a run with the documents that hold each, a block at a time."""
    held, at = _unpacked(held), 0
    for start, data in zip(starts, keys):
        step = np.cumsum(_unpacked(data), dtype=np.int64) + start
        yield step, held[at : at + len(step)].astype(np.int64)
        at += len(step)


def merged_counts(runs: list[Iterator[tuple[np.ndarray, np.ndarray]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs of ``(keys, counts)`` blocks into distinct keys, in order, with their summed counts.

    The heap holds the run whose block ends first. Up to that end no run can
    bring new keys, so everything until there is added up and given out.
    """
    heads, heap = {}, []

    def advance(run: int) -> None:
        if (block := next(runs[run], None)) is not None:
            heads[run] = block
            heapq.heappush(heap, (int(block[0][-1]), run))

    for run in range(len(runs)):
        advance(run)
    while heap:
        end, ready, emptied = heap[0][0], [], []
        while heap and heap[0][0] == end:
            emptied.append(heapq.heappop(heap)[1])
        for run, (keys, counts) in list(heads.items()):
            cut = np.searchsorted(keys, end, side="right")
            if cut:
                ready.append((keys[:cut], counts[:cut]))
                heads[run] = keys[cut:], counts[cut:]
        for run in emptied:
            del heads[run]
            advance(run)
        distinct, place = np.unique(np.concatenate([keys for keys, _ in ready]), return_inverse=True)
        counts = np.concatenate([counts for _, counts in ready])
        yield distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def _count(runs: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Count the pairs of one lot of runs."""
    streams = [_blocks(*run) for run in zip(runs["keys"], runs["starts"], runs["held"])]
    found = [np.stack(block) for block in merged_counts(streams)]
    keys, counts = np.concatenate(found, axis=1)
    return pd.DataFrame({"part": runs["part"].iloc[0], "lot": runs["lot"].iloc[0], "pair": keys, "documents": counts})


def _shares(runs: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
    """What the pairs of one lot of runs add to each of its documents."""
    counted = counted.sort_values("pair")
    pairs, counts, best = (counted[c].to_numpy() for c in ("pair", "total", "best"))
    out = []
    for run in runs.itertuples():
        keys = np.concatenate([keys for keys, _ in _blocks(run.keys, run.starts, run.held)])
        place = np.repeat(np.searchsorted(pairs, keys), _unpacked(run.held))
        document, times, rows = _unpacked(run.document), _unpacked(run.times).astype(np.int64), _unpacked(run.rows)
        # Sums of whole numbers, in halves that doubles hold exactly.
        total = times * counts[place]
        low, high = (np.bincount(document, half, len(rows)).astype(np.int64) for half in (total & 0xFFFFFFFF, total >> 32))
        some = np.bincount(document, minlength=len(rows)) > 0
        n_best = np.bincount(document, times * best[place], len(rows)).astype(np.int64)
        out.append(pd.DataFrame({"row": rows[some], "count_sum": (low + (high << 32))[some], "n_best": n_best[some]}))
    return pd.concat(out, ignore_index=True)


RUNS = "keys array<binary>, starts array<long>, held binary, document binary, times binary, rows binary"


def count_links(aligned: DataFrame) -> DataFrame:
    """Count linked pairs over all documents and add up what each document links.

    ``aligned`` needs ``links``, as :func:`align` packs them; its other columns
    are kept, but ``n_best`` and ``count_sum`` are replaced. ``count_sum`` adds the
    pair's count for every link of the document; ``n_best`` is the number of
    links whose count is the highest of their first token, ties included.
    Documents without links have zeros.
    """
    spark = aligned.sparkSession
    folder = new_work_folder(spark, "alignment")
    others = [c for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
    own = aligned.select(F.struct(*others).alias("doc"), F.monotonically_increasing_id().alias("row"), "links")
    own.write.parquet(f"{folder}/aligned")
    docs = spark.read.parquet(f"{folder}/aligned")

    def spill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, links, pairs = [], [], 0
        for batch in batches:
            for row, link in zip(batch["row"], batch["links"]):
                rows.append(row)
                links.append(_unpacked_pairs(link))
                pairs += len(links[-1])
                if pairs >= RUN_PAIRS:
                    yield _runs(np.array(rows), links)
                    rows, links, pairs = [], [], 0
        if links:
            yield _runs(np.array(rows), links)

    linked = docs.where(F.octet_length("links") > 0).select("row", "links")
    linked.mapInPandas(spill, f"part int, {RUNS}").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    largest = runs.groupBy("part").agg(F.sum(F.octet_length("document")).alias("size")).agg(F.max("size")).first()[0]
    lots = math.ceil((largest or 1) / MERGE_BYTES)
    dealt = runs.withColumn("lot", F.pmod(F.xxhash64("rows"), F.lit(lots)).cast("int"))

    dealt.select("part", "lot", "keys", "starts", "held").groupBy("part", "lot").applyInPandas(
        _count, "part int, lot int, pair long, documents long"
    ).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    first = F.shiftright("pair", 16)
    totals = counts.groupBy("pair").agg(F.sum("documents").alias("total"))
    highest = totals.groupBy(first.alias("first")).agg(F.max("total").alias("highest"))
    known = totals.join(highest, first == highest["first"]).select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    back = counts.select("part", "lot", "pair").join(known, "pair")
    shares = (
        dealt.groupBy("part", "lot")
        .cogroup(back.groupBy("part", "lot"))
        .applyInPandas(_shares, "row long, count_sum long, n_best long")
        .groupBy("row")
        .agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    )
    none = F.lit(0).cast("long")
    return docs.join(shares, "row", "left").select(
        "doc.*", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum")
    )
