"""Read the input tables of a tables folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import MESSAGE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales topic as dumped to ``sale_messages``: one row per message read.

    Read with the fixed message schema, not one inferred from the files.
    """
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(tables_dir, "sale_messages"))
