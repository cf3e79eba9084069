"""Bring an index with readable dates up to date by copying only what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.runs import read_runs, write_run
from .documents import reindex_documents

#: One row per document that a run looked at; a rejected one has a ``reason`` and no ``action``.
RUN_SCHEMA = "doc_id string, doc string, doc_version long, action string, reason string"


def _newest(runs: DataFrame) -> DataFrame:
    """What the last run that looked at each document left of it."""
    return runs.groupBy("doc_id").agg(F.max_by(F.struct("doc_version", "doc", "reason"), "doc_version").alias("last"))


def copy_changes(live: DataFrame, folder: str) -> DataFrame:
    """Copy the documents of ``live`` that are new or have a higher version than at the last copy.

    ``live`` has ``doc_id, doc, doc_version``. Dates are rewritten as in a full
    reindex. Returns the copied documents: ``doc_id, action, doc_version, doc``,
    where ``action`` is ``replaced`` if the target in ``folder`` held the id, else
    ``added``. Rejected documents leave the target; see :func:`rejected`.
    """
    seen = _newest(read_runs(live.sparkSession, folder, RUN_SCHEMA)).select(
        "doc_id", F.col("last.doc_version").alias("seen"), F.col("last.reason").isNull().alias("held")
    )
    due = live.join(seen, "doc_id", "left").where("seen IS NULL OR doc_version > seen")
    copied, rejects = reindex_documents(due, keep=("doc_version", "held"))
    action = F.when(F.col("held"), "replaced").otherwise("added")
    outcome = copied.withColumn("action", action).unionByName(rejects, allowMissingColumns=True)
    written = write_run(outcome.select("doc_id", "doc", "doc_version", "action", "reason"), folder)
    return written.where("action IS NOT NULL").select("doc_id", "action", "doc_version", "doc")


def target(spark: SparkSession, folder: str) -> DataFrame:
    """The index with readable dates: ``doc_id, doc``."""
    return _newest(read_runs(spark, folder, RUN_SCHEMA)).where("last.reason IS NULL").select("doc_id", "last.doc")


def rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose newest version could not be copied: ``doc_id, doc, reason``."""
    newest = _newest(read_runs(spark, folder, RUN_SCHEMA)).where("last.reason IS NOT NULL")
    return newest.select("doc_id", "last.doc", "last.reason")
