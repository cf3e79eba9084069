"""The corpus operators applied to the tables of a folder.

Each job takes ``(spark, tables_dir)`` and works on a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    alignment,
    decontamination,
    language_id,
    line_dedup,
    mixing,
    packing,
    repeats,
    simhash,
    toxicity,
    url_filter,
)

#: Sites whose pages are always taken or left.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def fold(folds: int) -> Column:
    """A document's fold, 0 to ``folds - 1``, by the CRC of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the words that the source mix takes of it."""
    units = mixing.mixture(read_table(spark, tables_dir, "documents"))
    return units.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("row"),
    ).drop("row")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur across their source."""
    return line_dedup.drop_boilerplate(read_table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with place and similarity."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_items(docs, items).drop("text_hash")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL with the rule and the verdict on it."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(4) == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = fold(5) == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.with_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id",
        "held_out",
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    removed = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return removed.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the training sequences and a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.tokenize(docs, tokenizer_file("byte_bpe_50k.json", tokenizers))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def linked_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers go together in every document, against the whole corpus."""
    files = (tokenizer_file(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignment.align(read_table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
