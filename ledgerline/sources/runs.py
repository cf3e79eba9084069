"""Folders that a job adds to run by run, each run a Parquet folder of its own.

A run counts once Spark has marked its folder as complete, so one that failed
halfway leaves nothing behind that a later run would read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def finished_runs(spark: SparkSession, folder: str) -> list[str]:
    """The folders of all complete runs under ``folder``; none if it does not exist."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/run=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().toString() for mark in found or [])


def read_runs(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all complete runs under ``folder``."""
    paths = finished_runs(spark, folder)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_run(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``rows`` to ``folder`` as one run and return them as written."""
    path = f"{folder}/run={uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
