"""Language identification: multinomial naive Bayes over hashed character n-grams.

The log-probability matrix (hash buckets x languages) is learned from labelled
texts and shipped to the executors, where numpy scores a batch of texts by
looking up the rows of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Buckets that n-grams are hashed to. The model has 4 bytes for each and language.
BUCKETS = 1 << 16  # as many as the hash below gives
ORDERS = (1, 2, 3)
#: Labelled documents the model is fitted on, about: a sample by hash of id and text.
TRAINING_DOCUMENTS = 20_000
UNKNOWN = "und"
#: N-grams that are scored at a time, about.
BATCH_GRAMS = 250_000

_LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of the n-grams of a text's lower-cased words (no letters: none)."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _LETTER[codes]
    if not letters.any():
        return np.empty(0, np.uint32)
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    kept[0] = True
    codes = np.where(letters, codes, np.uint32(32))[kept] * np.uint32(0x9E3779B1)
    mixed, found = np.zeros(len(codes), np.uint32), []
    for order in range(1, max(ORDERS) + 1):
        mixed = (mixed[: len(codes) - order + 1] ^ codes[order - 1 :]) * np.uint32(0x01000193)
        if order in ORDERS:
            found.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(16))
    return np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log priors, and log P(bucket | language) by bucket."""

    languages: list[str]
    priors: np.ndarray
    matrix: np.ndarray

    def scores(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its posterior probability.

        Only the matrix rows of n-grams that occur are read, and added up for
        many texts at once.
        """
        waiting, grams = [], 0
        for text in texts:
            waiting.append(ngram_buckets(text))
            grams += len(waiting[-1])
            if grams >= BATCH_GRAMS:
                yield from self._scores(waiting)
                waiting, grams = [], 0
        yield from self._scores(waiting)

    def _scores(self, texts: list[np.ndarray]) -> Iterator[tuple[str, float]]:
        sizes = np.array([len(found) for found in texts], np.int64)
        known = np.flatnonzero(sizes) if self.languages else []
        results = [(UNKNOWN, 0.0)] * len(texts)
        if len(known):
            rows = self.matrix[np.concatenate(texts)]
            totals = self.priors + np.add.reduceat(rows, (np.cumsum(sizes) - sizes)[known], axis=0, dtype=np.float64)
            best = totals.argmax(axis=1)
            shares = 1.0 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            for text, language, share in zip(known.tolist(), best.tolist(), shares.tolist()):
                results[text] = self.languages[language], share
        yield from results


def _count_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            mine = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            mine[:BUCKETS] += np.bincount(ngram_buckets(text), minlength=BUCKETS)
            mine[BUCKETS] += 1
    for lang, mine in counts.items():
        filled = np.flatnonzero(mine)
        yield pd.DataFrame({"lang": lang, "bucket": filled, "n": mine[filled]})


def fit(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from ``labelled(lang, text)``; rows with a null in either are left out.

    About ``documents`` rows are used, chosen by hash, or all if there are
    fewer. Without any the model knows no language and answers ``und``.
    """
    labelled = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    share = documents / max(1, labelled.count())
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < int(share * 1_000_003))
    counted = labelled.mapInPandas(_count_buckets, "lang string, bucket int, n long")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[rows["bucket"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    smoothed = counts[:BUCKETS] + 0.5
    matrix = np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, np.log(counts[BUCKETS] / max(1, counts[BUCKETS].sum())), matrix)


def _language(docs: DataFrame, model: LanguageModel, text: str):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(shared.value.scores(texts)), columns=["language", "score"])

    return predict(F.col(text))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``lang_score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0. Existing
    columns of these names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "lang_score")]
    found = docs.select(F.struct(*kept).alias("row"), _language(docs, model, text).alias("found"))
    return found.select("row.*", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("lang_score"))


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose language is recognised with at least ``least_score``.

    Rejects texts without letters and texts that no language explains better
    than the others together. Columns are those of ``docs``.
    """
    found = docs.select(F.struct("*").alias("row"), _language(docs, model, "text").alias("found"))
    return found.where((F.col("found.language") != UNKNOWN) & (F.col("found.score") >= least_score)).select("row.*")
