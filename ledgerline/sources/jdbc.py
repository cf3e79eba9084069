"""Keyed upserts into a relational table over JDBC.

Executors write the batch to a staging table in parallel with Spark's JDBC
writer; one ``MERGE`` statement then applies it to the target by key. The
statement runs through a caller-supplied ``execute`` function (for example a
DB-API cursor's ``execute``), so credentials and drivers stay with the
caller. Standard ``MERGE`` is available in PostgreSQL 15 and later and in most
other databases; replaying the same batch leaves the same table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SQL_TYPES = {
    T.StringType: "VARCHAR(255)",
    T.IntegerType: "INTEGER",
    T.LongType: "BIGINT",
    T.DoubleType: "DOUBLE PRECISION",
    T.TimestampType: "TIMESTAMP",
    T.DateType: "DATE",
}


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def create_table_sql(table: str, schema: T.StructType, key: list[str]) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for a keyed output table."""
    columns = ", ".join(
        f"{_quote(f.name)} {_SQL_TYPES[type(f.dataType)]}" for f in schema.fields
    )
    keys = ", ".join(_quote(k) for k in key)
    return f"CREATE TABLE IF NOT EXISTS {table} ({columns}, PRIMARY KEY ({keys}))"


def merge_sql(table: str, staging: str, columns: list[str], key: list[str]) -> str:
    """A ``MERGE`` that replaces every non-key column of matching keys and inserts the rest."""
    on = " AND ".join(f"t.{_quote(k)} = s.{_quote(k)}" for k in key)
    values = [c for c in columns if c not in key]
    update = ", ".join(f"{_quote(c)} = s.{_quote(c)}" for c in values)
    names = ", ".join(_quote(c) for c in columns)
    inserted = ", ".join(f"s.{_quote(c)}" for c in columns)
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {update} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({inserted})"
    )


def delete_sql(table: str, staging: str, key: list[str]) -> str:
    """A ``DELETE`` of the rows whose key is in ``staging``."""
    same = " AND ".join(f"t.{_quote(k)} = s.{_quote(k)}" for k in key)
    return f"DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {same})"


def stage_batch(
    batch: DataFrame, url: str, staging: str, properties: dict[str, str], batch_size: int = 1000
) -> None:
    """Write one row per key of ``batch`` to ``staging`` from the executors."""
    options = dict(properties)
    options["batchsize"] = str(batch_size)
    batch.write.jdbc(url, staging, mode="overwrite", properties=options)


def upsert(
    batch: DataFrame,
    url: str,
    table: str,
    key: list[str],
    properties: dict[str, str],
    execute: Callable[[str], object],
    staging: str | None = None,
) -> None:
    """Stage ``batch`` (one row per key) and merge it into ``table``."""
    staging = staging or f"{table}_staging"
    stage_batch(batch, url, staging, properties)
    execute(merge_sql(table, staging, batch.columns, key))


def statement_runner(spark: SparkSession, url: str, properties: dict[str, str]) -> Callable[[str], object]:
    """An ``execute`` function on the JDBC driver that Spark itself uses.

    Each statement opens and closes its own connection.
    """

    def execute(sql: str) -> None:
        settings = spark._jvm.java.util.Properties()
        for name, value in properties.items():
            settings.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(url, settings)
        try:
            connection.createStatement().execute(sql)
        finally:
            connection.close()

    return execute


@dataclass
class Database:
    """Keyed tables in a relational database."""

    url: str
    execute: Callable[[str], object]
    properties: dict[str, str] = field(default_factory=dict)

    def create(self, table: str, schema: T.StructType, key: list[str]) -> None:
        """Create ``table`` unless it exists."""
        self.execute(create_table_sql(table, schema, key))

    def upsert(self, table: str, batch: DataFrame, key: list[str]) -> None:
        """Replace or add the keys of ``batch`` in ``table``."""
        upsert(batch, self.url, table, key, self.properties, self.execute)

    def delete(self, table: str, keys: DataFrame, key: list[str]) -> None:
        """Remove the rows of ``table`` whose key is in ``keys``."""
        staging = f"{table}_removed"
        stage_batch(keys.select(*key), self.url, staging, self.properties)
        self.execute(delete_sql(table, staging, key))
