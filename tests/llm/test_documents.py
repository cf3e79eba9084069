"""Operators on document texts against plain Python versions, on rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language_id, line_dedup, mixing, order_minhash, repeats, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, epoch int, lines_dropped int, fingerprint string"


def rows_of(texts, source="a"):
    return [(i, t, "xx", source, 0, 0, "own") for i, t in enumerate(texts)]


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Copies, near copies, a long text, and nulls and repeats in every key column."""
    rng = random.Random(5)
    base = words(rng, 300)
    texts = [base, base, base + " tail", "", None, "\t \n", "one two", "One  TWO", words(rng, 40_000), words(rng, 80)]
    rows = rows_of(texts) + [(3, "again", None, None, 0, 0, "x"), (None, "no id", "xx", "b", 0, 0, None), (9, texts[9], "xx", "a", 0, 0, "own")]
    return rows


def reference_fingerprint(text):
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[i : i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark, odd_rows):
    got = simhash.near_duplicate_groups(spark.createDataFrame(odd_rows, SCHEMA)).collect()
    prints = [(r[0], reference_fingerprint(r[1])) for r in odd_rows]
    group = {f: f for _, f in prints}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    lowest = {g: min((i for i, f in prints if group[f] == g and i is not None), default=None) for g in group.values()}
    want = sorted((str(i), f, str(lowest[group[f]])) for i, f in prints)
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in got) == want


def test_tiles_find_every_link_of_random_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centres for _ in range(30)}
    frame = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    links = [(r.node % 2**64, r.root % 2**64) for r in simhash.near_links(frame).collect()]
    assert len(links) < 40 * len(prints)

    def groups(pairs):
        parent = {p: p for p in prints}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in pairs:
            parent[find(a)] = find(b)
        return {frozenset(p for p in prints if find(p) == r) for r in map(find, prints)}

    ordered = sorted(prints)
    near = [(a, b) for i, a in enumerate(ordered) for b in ordered[i:] if (a ^ b).bit_count() <= 4]
    assert groups(links) == groups(near)


def test_one_document_of_each_group_stays(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = sorted(str(r.doc_id) for r in kept.collect())
    assert ids == sorted(["0", "3", "3", "6", "8", "9", "None"])


def test_repeats_match_a_search_of_all_strings(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_BYTES", 1_000)
    monkeypatch.setattr(repeats, "RANGE_BYTES", 4_000)
    rng = random.Random(8)
    passage = words(rng, 30)
    texts = [words(rng, 60) + passage[: rng.randrange(len(passage))] + words(rng, 9) for _ in range(40)]
    rows = [r for r in odd_rows if len(r[1] or "") < 9_999] + [(100 + i, t, "", "", 0, 0, "") for i, t in enumerate([*texts, "é" * 60, "é" * 45])]
    got = sorted((str(r.doc_id), bytes(r.kept)) for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    want = []
    for doc, text, *_ in rows:
        data = (text or "").encode()
        earlier = [(r[1] or "").encode() for r in rows if None not in (doc, r[0]) and r[0] < doc]
        covered = set()
        for i in range(len(data) - 49):
            if any(data[i : i + 50] in e for e in earlier):
                covered.update(range(i, i + 50))
        want.append((str(doc), bytes(b for i, b in enumerate(data) if i not in covered)))
    assert got == sorted(want)


def test_levels_stay_few_and_hold_everything():
    levels, rng = repeats.Levels(), np.random.default_rng(1)
    batches = [np.unique(rng.integers(0, 2**63, 50, np.uint64)) for _ in range(64)]
    for batch in batches:
        assert not levels.scan(batch).any()
        levels.add(batch)
    assert len(levels.levels) <= 7 and all(levels.scan(b).all() for b in batches)
    assert (repeats.unpack(repeats.pack(batches[0])) == batches[0]).all()


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randrange(1, 60)), "", s, 0, 0, "") for s, n in (("a", 400), ("b", 300), (None, 20)) for i in range(n)]
    docs = spark.createDataFrame(rows + rows[:3] + [(None, None, None, "a", 0, 0, "")], SCHEMA)
    units = mixing.mixture(docs).collect()
    assert units == mixing.mixture(docs.repartition(7)).collect() or sorted(map(str, units)) == sorted(map(str, mixing.mixture(docs.repartition(7)).collect()))
    total = sum(u["size"] * u["rows"] for u in units)
    for source in ("a", "b", None):
        own = [u for u in units if u.source == source]
        taken = sum(u["size"] * u["rows"] * u.copies for u in own)
        assert abs(taken - own[0].target) <= 120 and max(u.copies for u in own) <= 3
    assert abs(sum({u.source: u.target for u in units}.values()) - total) < 1e-6 * total
    mixed = mixing.mix(docs)
    assert mixed.columns.count("epoch") == 1
    assert mixed.count() == sum(u["rows"] * u.copies for u in units)


def test_boilerplate_lines_go_and_copies_stay(spark):
    rng = random.Random(4)
    pages = [f"{words(rng, 5)}\nAll rights reserved\n{words(rng, 5)}" for _ in range(20)]
    copy = "\n".join(words(rng, 5) for _ in range(6))
    docs = spark.createDataFrame(rows_of([*pages, *[f"{copy}\nn{i}" for i in range(8)], *["same\ntext"] * 30, None, ""]), SCHEMA)
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(docs).collect()}
    assert all("reserved" not in got[i].text and got[i].lines_dropped == 1 for i in range(20))
    assert all(copy in got[i].text for i in range(20, 28)) and got[30].text == "same\ntext"
    assert got[58].text is None and got[59].text == ""


def test_short_pages_lose_their_menu(spark):
    rng = random.Random(12)
    pages = [f"Home\nProducts\nContact\n{words(rng, 8)}\n{words(rng, 8)}" for _ in range(20)]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows_of(pages), SCHEMA)).collect()
    assert all(r.lines_dropped == 3 and r.text == pages[r.doc_id].split("\n", 3)[3] for r in got)


def test_pages_that_are_mostly_menu_lose_it(spark):
    pages = [f"Home\nOur products\nContact\nItem {i}" for i in range(200)]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows_of(pages), SCHEMA)).collect()
    assert all(r.lines_dropped == 3 and r.text == f"Item {r.doc_id}" for r in got)


def test_line_counts_equal_plain_counts(spark):
    rng = random.Random(31)
    lines = [f"line {i}" for i in range(12)]
    pages = sorted({"\n".join(rng.choices(lines, [2**-i for i in range(12)], k=3) + [words(rng, 30)]) for _ in range(150)})
    on = Counter(line for page in pages for line in set(page.split("\n")))
    kept = ["\n".join(line for line in page.split("\n") if on[line] <= max(4, 0.1 * len(pages))) for page in pages]
    docs = spark.createDataFrame(rows_of(pages + pages[:40]), SCHEMA)
    got = line_dedup.drop_boilerplate(docs, ratio=0.1).orderBy("doc_id").collect()
    assert [r.text for r in got] == kept + kept[:40]


def test_lines_on_few_pages_in_a_hundred_recur(spark):
    rng = random.Random(13)
    first = ["Share this page"] * 12 + ["Thank you."] * 5 + [words(rng, 4) for _ in range(583)]
    pages = [f"{line}\n{words(rng, 9)}" for line in first]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows_of(pages), SCHEMA)).collect()
    assert sorted(r.doc_id for r in got if r.lines_dropped) == list(range(12))


def test_benchmark_items_are_found_whole_and_edited(spark):
    rng = random.Random(6)
    items = [(i, words(rng, n, 5000)) for i, n in enumerate((15, 40, 40, 60))] + [(8, "too short"), (9, None)]
    edited = items[3][1].split()
    edited[2] = "changed"
    texts = [f"{words(rng, 50)} {items[1][1].upper()} {words(rng, 50)}", " ".join(edited), words(rng, 500), None, "", items[0][1]]
    docs, bench = spark.createDataFrame(rows_of(texts), SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_items(docs, bench).collect()}
    assert set(found) == {(0, 1), (1, 3), (5, 0)}
    assert found[0, 1].first_word == 50 and found[0, 1].words == 40 and 0.8 <= found[1, 3].similarity < 1
    left = decontamination.drop_contaminated(docs, bench)
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4] and left.columns == docs.columns


def test_short_items_are_found_by_all_their_words():
    index = decontamination.ItemIndex([(1, "Four words make this"), (2, "one"), (3, "four WORDS make this"), (4, " ")])
    found = sorted(index.matches(b"here four words make this item of one or one"))
    assert found == [(1, 1.0, 1, 4), (2, 1.0, 7, 1), (3, 1.0, 1, 4)]
    assert index.matches(b"four words make") == index.matches(b"") == []


def test_edited_item_with_a_distant_fingerprint_is_found():
    """With this seed the fingerprints of item and text differ in 23 bits."""
    item = words(random.Random(875), 59, 5000).split()
    edited = [*item[:20], "changed", *item[21:-1], "changed"]
    index = decontamination.ItemIndex([(1, " ".join(item))])
    assert [m[0] for m in index.matches(" ".join(edited).encode())] == [1]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    syllables = {"aa": ["ka", "mo", "ti", "ru"], "bb": ["schr", "el", "und", "ig"]}
    texts = [(lang, "".join(rng.choice(s) + rng.choice(["", " "]) for _ in range(60))) for _ in range(60) for lang, s in syllables.items()]
    model = language_id.fit(spark.createDataFrame(texts[:80] + [(None, "x"), ("aa", None)], "lang string, text string"))
    docs = spark.createDataFrame(rows_of([t for _, t in texts[80:]] + [None, "", "12 ½ !"]), SCHEMA)
    got = [r.lang_pred for r in language_id.identify(docs, model).orderBy("doc_id").collect()]
    assert got == [lang for lang, _ in texts[80:]] + ["und"] * 3
    assert language_id.keep_identified(docs, model).count() == 40
    assert language_id.fit(spark.createDataFrame([], "lang string, text string")).languages == []
    assert list(language_id.LanguageModel([], np.empty(0), np.empty((0, 0))).scores(["any", None])) == [("und", 0.0)] * 2
    clashing = docs.withColumn("language_found", F.lit(1)).withColumn("lang_score", F.lit("x"))
    assert language_id.keep_identified(clashing, model).columns == clashing.columns
    dense = [model.priors + np.bincount(language_id.ngram_buckets(t), minlength=language_id.BUCKETS) @ model.matrix for _, t in texts]
    assert [lang for lang, _ in model.scores(t for _, t in texts)] == [model.languages[d.argmax()] for d in dense]


def test_toxic_words_are_found_in_disguise(spark):
    """The insult is made up: any word that only marked texts hold will do."""
    rng = random.Random(9)
    plain = [words(rng, 0) + " ".join(rng.choice(["garden", "window", "yellow", "summer", "grumble"]) for _ in range(30)) for _ in range(300)]
    texts = [f"{t[:50]} blorfan {t[50:]}" if i % 5 == 0 else t for i, t in enumerate(plain)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (4, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    tests = ["you blorfan", "you bl0rf4n", "you b l o r f a n", "you blooorfan", "yellow window garden", "", None]
    scores = [r.toxicity for r in toxicity.with_toxicity(spark.createDataFrame(rows_of(tests), SCHEMA), model).orderBy("doc_id").collect()]
    assert min(scores[:4]) >= 0.5 and max(scores[4:]) < 0.5


def test_every_ambiguous_spelling_is_searched(spark):
    """The insult ``vos`` is made up for the test."""
    rng = random.Random(10)
    plain = [" ".join(rng.choice(["garden", "window", "yellow", "summer", "grumble"]) for _ in range(30)) for _ in range(300)]
    docs = spark.createDataFrame([(i, f"{t[:50]} vos {t[50:]}" if i % 5 == 0 else t) for i, t in enumerate(plain)], "doc_id long, text string")
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic"))
    for hidden in ("vvooss", "v-os", "v--os", "v o s", "vo$", "vo$$!", "v.0.$"):
        assert model.score(f"you {hidden}") >= 0.5, hidden
    for clean in ("yellow!", "summer-garden", "455 $50 1,000", "window grumble !!"):
        assert model.score(clean) < 0.5, clean
    assert model.restorer.word("yellow!!").strip() == "yellow" and model.restorer.word("1,050") == "1,050"


def insults_learned(spark, insult, rng):
    """A model of made-up texts in which every fifth holds the made-up ``insult``."""
    plain = [" ".join(rng.choice(["garden", "летний", "жёлтый", "summer", "καλημέρα"]) for _ in range(30)) for _ in range(300)]
    texts = [f"{t} {insult} {t[::-1]}" if i % 5 == 0 else t for i, t in enumerate(plain)]
    docs = spark.createDataFrame([*enumerate(texts), *enumerate(texts[:9])], "doc_id long, text string")
    return toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic"))


def test_every_letter_of_a_word_counts(spark):
    model = insults_learned(spark, "grumbledorf", random.Random(21))
    assert model.score("you grumbledorf") > max(model.score(f"you {other}") for other in ("grumbledish", "grumbledork", "grumbledorfs"))


def test_disguises_in_other_scripts_are_read(spark):
    """The insults are made up: Latin letters, signs, gaps and repeats hide them."""
    model = insults_learned(spark, "бормотак", random.Random(22))
    for hidden in ("бормотак", "БОРМОТАК", "бopмoтaк", "б0рм0т@к", "б о р м о т а к", "б-о-р-м-о-т-а-к", "борррмотак", "бор\u200bмотак", "«бормотак»"):
        assert model.score(f"летний {hidden}") >= 0.5, hidden
    for clean in ("летний жёлтый garden", "жёлтый-летний", "καλημέρα!", "", None):
        assert model.score(clean) < 0.5, clean
    greek = insults_learned(spark, "μπουρδας", random.Random(23))
    assert min(greek.score(w) for w in ("μπουρδας", "μπoυρδaς", "μ π ο υ ρ δ α ς", "μππππουρδας")) >= 0.5


def test_toxicity_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxicity string")
    model = toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.with_toxicity(none, model).count() == 0
    assert model.score("any text") == 0


def test_order_minhash_follows_order(spark):
    rng = random.Random(11)
    parts = [words(rng, 100, 5000) for _ in range(4)]
    texts = [" ".join(parts), " ".join(parts), " ".join([*parts[:3], words(rng, 100)]), " ".join(parts[::-1]), words(rng, 400, 5000), "", None, "a", "b b b b b b b b"]
    prints = order_minhash.with_fingerprint(spark.createDataFrame(rows_of(texts), SCHEMA)).orderBy("doc_id").select("fingerprint").collect()
    prints = [p[0] for p in prints]
    assert prints[0] == prints[1] and prints[5] == prints[6] and len(set(map(len, prints))) == 1
    from pyspark.sql import functions as F

    pairs = spark.createDataFrame([(prints[0], p) for p in prints], "a string, b string")
    like = [r[0] for r in pairs.select(order_minhash.likeness(F.col("a"), F.col("b"))).collect()]
    assert like[0] == like[1] == 1.0 and like[2] > 0.25 and like[3] < 0.95 and like[4] < 0.1


@pytest.mark.parametrize("operator", [
    simhash.near_duplicate_groups, simhash.keep_one_per_group, repeats.remove_repeats, mixing.mixture, mixing.mix,
    line_dedup.drop_boilerplate, order_minhash.with_fingerprint,
])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
