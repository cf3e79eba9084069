"""Prepare ``documents`` for language-model training, one stage after the other.

Stages, each a function of ``(spark, docs, tables_dir)``:

1. drop documents whose language is not recognised,
2. drop lines that recur across a source,
3. keep one document of each group of near duplicates,
4. drop documents that hold benchmark items,
5. mix the sources to their target weights, repeating documents where needed.

:func:`run` writes what each stage returns to the shared folder and reads it
back for the next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontamination, language_id, line_dedup, mixing, simhash
from ledgerline.session import new_work_folder
from ledgerline.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a recognised language, by a model of the labelled ones."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that recur across their source."""
    return line_dedup.drop_boilerplate(docs).drop("lines_dropped")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's weight asks for."""
    return mixing.mix(docs)


STAGES = [
    ("language identification", identified),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the training mix."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
