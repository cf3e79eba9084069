"""Packing and alignment of tokens against plain versions, on made-up texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import alignment, packing, tokens
from ledgerline.llm.jobs import tokenizer_file

# Made up for the test: white space of all kinds, control strings, several scripts, no text at all.
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n and\ttabs  ",
    "a word",
    "a word",
    "<|endoftext|> and <s> are <|endoftext|>text",
    "café 日本語 привет　\U0001f600 \u0001 \x1c! \x1d",
    "don't 's ́ x́ ﬁ ▁ low",
    "stream of sales " * 700,
    "日本" * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clashing") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_words_give_the_ids_of_whole_texts():
    texts = [text for text in TEXTS if text]
    for plain in (False, True):
        whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
        whole.encode_special_tokens = plain
        ids, sizes, exact = tokens.byte_bpe(tokenizer_file("byte_bpe_50k.json"), plain).spelled(texts)
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        assert [p.tolist() for p in parts] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
        assert exact.all()
    pieces = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    ids, sizes = tokens.piece_bpe(tokenizer_file("piece_bpe_32k.model"))([" " + text for text in texts])
    assert [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])] == [pieces.encode(t) for t in texts]


def test_packed_pieces_hold_every_id_once(docs):
    whole = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = packing.tokenize(docs, tokenizer_file("byte_bpe_50k.json"), capacity=64)
    packed = packing.pack(pieces, capacity=64)
    rows = packed.orderBy("doc_id", "start").collect()
    held = defaultdict(list)
    for row in rows:
        assert row["start"] == len(held[row["doc_id"]])
        held[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    assert dict(held) == {
        i: [*whole.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(TEXTS)
    }
    places = defaultdict(list)
    for row in rows:
        places[row["sequence_id"]].append((row["offset"], row["length"], bytes(row["ids"])))
    made = {row["sequence_id"]: row for row in packing.sequences(packed, 64, pad_id=7).collect()}
    for sequence, parts in places.items():
        end, text = 0, b""
        for offset, length, ids in sorted(parts):
            assert offset == end
            end, text = end + length, text + ids
        assert end <= 64 and made[sequence]["n_tokens"] == end
        padding = 0 if end.bit_count() == 1 else 64 - end
        assert bytes(made[sequence]["ids"]) == text + bytes([7, 0, 0, 0]) * padding
    assert packing.pack(pieces.limit(0), capacity=64).collect() == []


@pytest.mark.parametrize("mean", [30, 300, 1500])
def test_plan_wastes_little(mean):
    lengths = np.minimum(np.random.default_rng(mean).geometric(1 / mean, 40_000), 2048)
    sizes = packing.rounded(lengths)
    assert (sizes >= lengths).all() and (sizes <= 2048).all()
    histogram = dict(zip(*(x.tolist() for x in np.unique(sizes, return_counts=True))))
    filled, seen = Counter(), defaultdict(list)
    for size, first, last, sequence, each, slot in packing.plan(histogram):
        seen[size] += range(first, last + 1)
        for rank in range(last - first + 1):
            filled[sequence + rank // each] += size
    assert {size: len(ranks) for size, ranks in seen.items()} == histogram
    assert all(sorted(ranks) == list(range(len(ranks))) for ranks in seen.values())
    assert max(filled.values()) <= 2048
    shortest = max(lengths.sum() / 2048, (lengths > 1024).sum())
    assert len(filled) <= 1.02 * shortest + 2


def by_walking(texts):
    """Groups, links and counts of every text, one token at a time."""
    a_file, b_file = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    a_model, b_model = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = tokens.byte_bpe(a_file, True).spelling, tokens.piece_bpe(b_file).spelling
    groups, links = {}, {}
    for number, text in enumerate(texts):
        groups[number], links[number] = [], Counter()
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if not text or {b"".join(a_bytes[i] for i in a), b"".join(b_bytes[i] for i in b)} != {f" {text}".encode()}:
            continue
        left, right, behind = [], [], 0
        while a or b:
            if behind <= 0:
                left.append(a.pop(0))
                behind += len(a_bytes[left[-1]])
            else:
                right.append(b.pop(0))
                behind -= len(b_bytes[right[-1]])
            if behind == 0:
                groups[number].append((left, right))
                links[number].update((x, y) for x in left for y in right)
                left, right = [], []
    documents = Counter(pair for found in links.values() for pair in found)
    highest = defaultdict(int)
    for (x, _), count in documents.items():
        highest[x] = max(highest[x], count)
    return {
        number: (
            sum(len(x) for x, _ in groups[number]),
            sum(len(y) for _, y in groups[number]),
            len(groups[number]),
            found.total(),
            ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups[number]),
            sum(n for pair, n in found.items() if documents[pair] == highest[pair[0]]),
            sum(n * documents[pair] for pair, n in found.items()),
        )
        for number, found in links.items()
    }


def test_alignment_equals_a_walk(docs, monkeypatch):
    monkeypatch.setattr(alignment, "MERGE_BYTES", 60)  # several lots a part
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    counted = alignment.count_links(alignment.align(docs, *files).withColumn("count_sum", F.lit("replaced")))
    columns = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert {row["doc_id"]: tuple(row[c] for c in columns) for row in counted.collect()} == by_walking(TEXTS)
    assert alignment.count_links(alignment.align(docs.limit(0), *files)).collect() == []


def test_large_groups_count_the_same(monkeypatch):
    draw = np.random.default_rng(8)
    a, b = draw.integers(0, 6, 400), draw.integers(0, 6, 300)
    group_a, group_b = np.sort(np.append(draw.integers(0, 9, 391), range(9))), np.sort(np.append(draw.integers(0, 9, 291), range(9)))
    text_of_group = np.arange(9) // 4
    each = [part.tolist() for part in alignment._pairs(a, b, group_a, group_b, text_of_group)]
    monkeypatch.setattr(alignment, "LARGE_GROUP", 1400)
    assert [part.tolist() for part in alignment._pairs(a, b, group_a, group_b, text_of_group)] == each


def test_merge_adds_up_equal_keys():
    draw = np.random.default_rng(3)
    runs, expected = [], Counter()
    for _ in range(7):
        keys = np.unique(draw.integers(0, 300, 120))
        counts = draw.integers(1, 9, len(keys))
        expected.update(dict(zip(keys.tolist(), counts.tolist())))
        runs.append(iter([(keys[i : i + 10], counts[i : i + 10]) for i in range(0, len(keys), 10)]))
    merged = [(k, c) for keys, counts in alignment.merged_counts(runs) for k, c in zip(keys.tolist(), counts.tolist())]
    assert merged == sorted(expected.items())


def test_tokenizers_come_from_the_named_folder(tmp_path):
    assert tokenizer_file("x.json", str(tmp_path)) == os.path.join(tmp_path, "x.json")
