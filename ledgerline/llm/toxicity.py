"""Toxicity scores that see through disguised spelling.

Disguised words (``1d10t``, ``i d i o t``, ``idiiiot``) are restored as a noisy
channel: each character allows several readings, and a Viterbi search picks the
spelling that is likeliest under a character language model of the corpus. The
restored text is scored by the toxic evidence of its words, learned from
labelled documents. A word is judged as a whole if enough documents hold it, and
else by the longest of its beginnings that they do, the less the more letters
follow. So ``loser`` does not taint every word in ``lose``. Letters of all scripts
count alike.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that digits and signs stand for.
READINGS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: What digits, signs and Latin letters stand for in words that hold letters of another script.
CYRILLIC = {
    "0": "о", "3": "зе", "4": "ч", "6": "б", "@": "а",
    "a": "а", "b": "в", "c": "с", "e": "е", "h": "н", "k": "к", "m": "м", "o": "о", "p": "р", "t": "т", "x": "х", "y": "у",
}
GREEK = {
    "0": "ο", "3": "ε", "@": "α",
    "a": "α", "e": "ε", "i": "ι", "k": "κ", "n": "η", "o": "ο", "p": "ρ", "t": "τ", "u": "υ", "v": "ν", "w": "ω", "x": "χ", "y": "γ",
}
#: Signs that may also just end a word.
CLOSING = "!|+"
#: Log probabilities of the channel: a sign for a letter, a letter repeated, a separator put in.
SUBSTITUTED, REPEATED, SPACED = -1.0, -1.0, -0.5

#: Symbols of the language model: 0 for anything between words, a-z, and 32 for other
#: letters. Letters 32 code points apart share one, so those of an alphabet have their own.
OTHER_LETTERS = 27
SYMBOLS = OTHER_LETTERS + 32
#: The tables below end at this code point, a letter that stands for all above it.
LAST_CODE = 0x20000


def _symbol(letter: str) -> int:
    if letter.isascii():
        return ord(letter) - ord("a") + 1 if letter.isalpha() else 0
    return OTHER_LETTERS + ord(letter) % 32 if unicodedata.category(letter)[0] in "LM" else 0


_SYMBOL = np.array([_symbol(chr(code).lower()[0]) for code in range(LAST_CODE + 1)], np.uint8)
_SIGN = np.zeros(LAST_CODE + 1, bool)
_SIGN[[ord(c) for c in READINGS]] = True
_DIGIT = np.zeros(LAST_CODE + 1, bool)
_DIGIT[ord("0") : ord("9") + 1] = True

#: Labelled documents that word evidence is learned from, about: a sample by hash of the text.
TRAINING_DOCUMENTS = 40_000
#: Buckets for words and for their beginnings of these many UTF-8 bytes. Letters outside ASCII
#: take two or more, so words that start with them share shorter beginnings: this spares false alarms.
FEATURES = 1 << 21
HEADS = (4, 5, 6, 8)
#: Evidence of a word beginning starts at so many documents with the usual share of toxic ones.
#: One that as many documents hold overrules the shorter beginnings of its words.
PRIOR_DOCUMENTS = 4.0
#: Each byte that follows a known beginning leaves so much of its evidence.
UNKNOWN_LETTER = 0.97
#: In long texts the second strongest word counts so much, since one word may look
#: toxic by chance; in a text of ``FEW_WORDS`` half of that.
NEXT = 0.5
FEW_WORDS = 20
CHUNK = 1 << 20

_SPACED = re.compile(r"(?<![^\W_]|[@$!|+])(?:[^\W_]|[@$!|+])(?:[ .*_-](?:[^\W_]|[@$!|+])){2,}(?![^\W_]|[@$!|+])")
_ALIKE = re.compile(r"(.)\1{2,}", re.DOTALL)
_CYRILLIC = re.compile("[\u0400-\u04ff]")
_GREEK = re.compile("[\u0370-\u03ff]")


#: Characters that show nothing, and spaces outside ASCII.
_HIDDEN = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]")
_WIDE_SPACE = re.compile(r"[^\S\x00-\x7f]")


def _plain(text: str | None) -> str:
    """The text in lower case, without hidden characters, all its spaces in ASCII."""
    text = (text or "").lower()
    return text if text.isascii() else _WIDE_SPACE.sub(" ", _HIDDEN.sub("", text))


def _codes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), LAST_CODE)


def trigram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of three symbols in a row, over all texts of a partition."""
    counts = np.zeros(SYMBOLS**3, np.int64)

    def add(texts: list[str]) -> None:
        symbols = _SYMBOL[_codes("  ".join(["", *texts, ""]))]
        for start in range(0, len(symbols) - 2, CHUNK):
            part = symbols[start : start + CHUNK + 2].astype(np.int32)
            counts[:] += np.bincount((part[:-2] * SYMBOLS + part[1:-1]) * SYMBOLS + part[2:], minlength=SYMBOLS**3)

    waiting, size = [], 0
    for batch in batches:
        for text in batch["text"]:
            waiting.append(_plain(text))
            size += len(waiting[-1])
            if size >= CHUNK:
                add(waiting)
                waiting, size = [], 0
    add(waiting)
    filled = np.flatnonzero(counts)
    yield pd.DataFrame({"trigram": filled, "n": counts[filled]})


class Restorer:
    """Reads disguised words by Viterbi search under trigram log probabilities."""

    def __init__(self, counts: np.ndarray):
        smoothed = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.1
        self.logs = np.log(smoothed / smoothed.sum(axis=2, keepdims=True)).tolist()
        self._word = lru_cache(maxsize=100_000)(self.word)

    def __reduce__(self):
        return _restorer, (np.array(self.logs),)

    @staticmethod
    def readings(char: str, alike: dict[str, str] = READINGS) -> list[tuple[str, float]]:
        """What a character may stand for, with its log probability."""
        found = [(char, 0.0)] if _symbol(char) else []
        found += [(letter, SUBSTITUTED) for letter in alike.get(char) or ("" if found else READINGS.get(char, ""))]
        return found or [("", SPACED), (" ", 0.0)]

    def word(self, written: str, pairs: bool = False) -> str:
        """The likeliest word or words behind ``written``.

        Characters three times in a row may stand for one letter, and with
        ``pairs`` any two letters alike. Digits without a letter are a number
        and stay.
        """
        if not any(map(str.isalpha, written)) and any(map(str.isdigit, written)):
            return written
        alike = CYRILLIC if _CYRILLIC.search(written) else GREEK if _GREEK.search(written) else READINGS
        drawn_out = {i for m in _ALIKE.finditer(written) for i in range(*m.span())}
        closing = len(written.rstrip(CLOSING))
        paths: dict[tuple[int, int, str], tuple[float, tuple]] = {(0, 0, ""): (0.0, ())}
        for place, char in enumerate(written):
            readings = self.readings(char, alike) + [(" ", 0.0)] * (place >= closing)
            may_repeat = pairs or place in drawn_out
            ahead: dict[tuple[int, int, str], tuple[float, tuple]] = {}

            def reach(state, score, path, ahead=ahead):
                if state not in ahead or ahead[state][0] < score:
                    ahead[state] = score, path

            for (first, second, last), (score, path) in paths.items():
                for letter, cost in readings:
                    if not letter or (letter == last and (may_repeat or letter == " ")):
                        reach((first, second, last), score + (cost if not letter else cost + REPEATED), path)
                    if letter:
                        symbol = _symbol(letter)
                        gain = self.logs[first][second][symbol]
                        reach((second, symbol, letter), score + cost + gain, (path, letter))
            paths = ahead
        _, path = max((score + self.logs[a][b][0], path) for (a, b, _), (score, path) in paths.items())
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    def text(self, text: str | None, pairs: bool = False) -> np.ndarray:
        """Code points of ``text`` in lower case with disguised words restored.

        Many words are rightly spelled with two letters alike, so these are
        only read as one with ``pairs``.
        """
        text = _plain(text)
        codes = _codes(text)
        if _spaced_out(codes):
            text = _SPACED.sub(lambda m: self._word(m[0], pairs), text)
            codes = _codes(text)
        disguised = _disguised(codes, pairs)
        if not len(disguised):
            return codes
        gaps = np.concatenate([[-1], np.flatnonzero(codes <= 32), [len(codes)]])
        pieces, done = [], 0
        for word in np.unique(np.searchsorted(gaps, disguised)).tolist():
            start, end = int(gaps[word - 1]) + 1, int(gaps[word])
            pieces += [text[done:start], self._word(text[start:end].strip(".,;:?\"'()"), pairs)]
            done = end
        return _codes("".join([*pieces, text[done:]]))


def _restorer(logs: np.ndarray) -> Restorer:
    return Restorer(np.exp(logs) * 1e9)


def _spaced_out(codes: np.ndarray) -> bool:
    """Whether the text has three single letters in a row."""
    drawn = np.zeros(len(codes) + 2, bool)
    drawn[1:-1] = (_SYMBOL[codes] > 0) | _SIGN[codes]
    alone = drawn[1:-1] & ~drawn[:-2] & ~drawn[2:]
    return bool((alone[:-4] & alone[2:-2] & alone[4:]).any())


def _disguised(codes: np.ndarray, pairs: bool) -> np.ndarray:
    """Places with more than one reading.

    These are signs beside a letter or another sign, separators inside a word,
    Latin letters beside Greek or Cyrillic ones, and letters three times in a row,
    or twice with ``pairs``. Digits count as signs only beside letters.
    """
    letter, sign = _SYMBOL[codes] > 0, _SIGN[codes]
    mark = sign & ~_DIGIT[codes]
    beside = (sign[1:] & letter[:-1]) | (letter[1:] & sign[:-1]) | (mark[1:] & mark[:-1])
    if len(codes) and codes.max() >= 0x370:
        latin, other = letter & (codes < 128), (codes >= 0x370) & (codes < 0x500)
        beside |= (latin[1:] & other[:-1]) | (other[1:] & latin[:-1])
    drawn = np.flatnonzero(letter | sign)
    gaps = np.cumsum(codes <= 32)[drawn]
    split = (np.diff(drawn) > 1) & (np.diff(gaps) == 0) & (letter[drawn[1:]] | letter[drawn[:-1]])
    alike = (codes[1:] == codes[:-1]) & letter[1:]
    if not pairs:
        alike = alike[1:] & alike[:-1]
    return np.concatenate([np.flatnonzero(beside), drawn[:-1][split], np.flatnonzero(alike)])


def _utf8(codes: np.ndarray) -> np.ndarray:
    """The text in UTF-8, with a space for each character outside ASCII that is no letter."""
    codes = np.where((codes < 128) | (_SYMBOL[codes] > 0), codes, 32).astype("<u4")
    text = codes.tobytes().decode("utf-32-le", "surrogatepass")
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of a text, the word of each and its bytes after it, and hashes of the words.

    A word gives one feature for each of its beginnings of ``HEADS`` bytes, and
    one for the whole if it has three at least. Shorter beginnings come first.
    """
    data = _utf8(codes)
    letter = np.concatenate([[False], (_SYMBOL[data] > 0) | (data >= 128), [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    letters = data[letter[1:-1]].astype(np.uint64)
    places = (np.arange(len(letters)) - np.repeat(first, lengths)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed((places << np.uint64(8)) | letters))])
    whole = sums[first + lengths] - sums[first]
    found, words, after = [], [], []
    for size in HEADS:
        chosen = np.flatnonzero(lengths >= size)
        found.append(sums[first[chosen] + size] - sums[first[chosen]] + np.uint64(size))
        words.append(chosen)
        after.append(lengths[chosen] - size)
    chosen = np.flatnonzero(lengths > 2)
    found.append(whole[chosen])
    words.append(chosen)
    after.append(np.zeros(len(chosen), np.int64))
    buckets = (_mixed(np.concatenate(found)) >> np.uint64(43)).astype(np.int64)
    return buckets, np.concatenate(words), np.concatenate(after), whole


@dataclass
class ToxicityModel:
    """Restores texts and scores them by the toxic share of their words and word beginnings.

    ``settled`` marks those that enough documents hold.
    """

    restorer: Restorer
    evidence: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, np.float32))
    settled: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, bool))

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        return word_features(self.restorer.text(text))

    def score(self, text: str | None) -> float:
        """The higher score of the text's two readings: pairs of letters kept, or read as one where likelier."""
        kept, single = (self.restorer.text(text, pairs) for pairs in (False, True))
        score = self._evidence(kept)
        return score if np.array_equal(kept, single) else max(score, self._evidence(single))

    def _evidence(self, restored: np.ndarray) -> float:
        """Weighted evidence of the two strongest words, 0 to 1; the shorter the text, the more of the first."""
        found, words, after, whole = word_features(restored)
        evidence = self.evidence[found] * np.float32(UNKNOWN_LETTER) ** after
        shares = np.zeros(len(whole) + 2)
        np.maximum.at(shares, words[evidence > 0], evidence[evidence > 0])
        settled = self.settled[found]
        shares[words[settled]] = evidence[settled]  # of several, the last and longest stays
        second, first = np.partition(shares, -2)[-2:]
        weight = NEXT * len(whole) / (len(whole) + FEW_WORDS)
        return float((1 - weight) * first + weight * second)


def _toxic_contexts(shared):
    """Distinct pairs of a feature and the word before its first place in a text."""

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for text in batch["text"]:
                found, words, _, whole = shared.value.features(text)
                found, first = np.unique(found, return_index=True)
                words = words[first]
                before = np.where(words > 0, whole[words - 1], np.uint64(0)) >> np.uint64(40)
                parts.append((found.astype(np.uint64) << np.uint64(24)) | before)
            pairs = np.unique(np.concatenate(parts or [np.empty(0, np.uint64)]))
            yield pd.DataFrame({"feature": pairs >> np.uint64(24), "context": pairs & np.uint64(0xFFFFFF)}).astype("int32")

    return contexts


def _clean_counts(shared, wanted: np.ndarray):
    """Documents that hold each feature of the words with a wanted one."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(FEATURES, np.int32)
        for batch in batches:
            for text in batch["text"]:
                found, words, _, whole = shared.value.features(text)
                suspect = np.zeros(len(whole), bool)
                suspect[words[wanted[found]]] = True
                counts[np.unique(found[suspect[words]])] += 1
        filled = np.flatnonzero(counts)
        yield pd.DataFrame({"feature": filled, "n": counts[filled]})

    return count


def _totals(counted: DataFrame, key: str, size: int) -> np.ndarray:
    """Counts of partitions added up, as one array of fixed size."""
    rows = counted.groupBy(key).agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size)
    totals[rows[key].to_numpy()] = rows["n"].to_numpy()
    return totals


def fit(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from all texts of ``docs(doc_id, text)`` and from ``labels(doc_id, toxic)``.

    The character model counts every text. Word evidence comes from about
    ``documents`` labels, chosen by a hash of the id, or all if there are fewer;
    that bound lets them be broadcast to the texts. A word counts once for each
    word it follows in toxic documents, so the many copies of one document do
    not make its words look toxic. Labels without id or value and null texts are
    left out. Without toxic examples every score is 0.
    """
    context = docs.sparkSession.sparkContext
    trigrams = docs.select("text").mapInPandas(trigram_counts, "trigram int, n long")
    model = ToxicityModel(Restorer(_totals(trigrams, "trigram", SYMBOLS**3)))
    shared = context.broadcast(model)
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = documents / max(1, labels.count())
    if share < 1:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(share * 1_000_003))
    labelled = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(labels), "doc_id").select("text", "toxic")
    usual = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    pairs = labelled.where("toxic = 1").mapInPandas(_toxic_contexts(shared), "feature int, context int")
    repeated = pairs.distinct().groupBy("feature").agg(F.count("*").alias("n")).where("n >= 2")
    toxic = _totals(repeated, "feature", FEATURES)
    clean = labelled.where("toxic = 0").mapInPandas(_clean_counts(shared, toxic > 0), "feature int, n long")
    clean = _totals(clean, "feature", FEATURES)
    held = toxic + clean
    evidence = (toxic + PRIOR_DOCUMENTS * usual) / (held + PRIOR_DOCUMENTS) * (held > 0)
    return ToxicityModel(model.restorer, evidence.astype(np.float32), held >= PRIOR_DOCUMENTS)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``toxicity``, 0 to 1; texts without words (or null) score 0.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", score(F.col(text)))
