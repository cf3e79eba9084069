"""JDBC upsert statements and parallel staging (in-process Derby database)."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from ledgerline.schema import DAY_TOTALS_SCHEMA
from ledgerline.sources import jdbc
from ledgerline.streaming import pipeline


def test_merge_statement_replaces_values_by_key():
    sql = jdbc.merge_sql("sales_by_day", "stage", ["transaction_date", "total_sales"], ["transaction_date"])
    assert sql.startswith('MERGE INTO sales_by_day t USING stage s ON t."transaction_date" = s."transaction_date"')
    assert 'WHEN MATCHED THEN UPDATE SET "total_sales" = s."total_sales"' in sql
    assert sql.endswith('VALUES (s."transaction_date", s."total_sales")')


def test_delete_statement_matches_the_whole_key():
    assert jdbc.delete_sql("t1", "gone", ["a", "b"]) == (
        'DELETE FROM t1 t WHERE EXISTS (SELECT 1 FROM gone s WHERE t."a" = s."a" AND t."b" = s."b")'
    )


def test_create_table_statement():
    sql = jdbc.create_table_sql("sales_by_day", DAY_TOTALS_SCHEMA, ["transaction_date"])
    assert sql == (
        'CREATE TABLE IF NOT EXISTS sales_by_day ("transaction_date" DATE, '
        '"total_sales" DOUBLE PRECISION, PRIMARY KEY ("transaction_date"))'
    )


def test_staging_write_round_trip(spark):
    url = f"jdbc:derby:memory:ledger{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    batch = spark.createDataFrame([("2024-01-01", 5.0), ("2024-01-02", 7.5)], "d string, total double")
    batch = batch.selectExpr("CAST(d AS DATE) AS transaction_date", "total AS total_sales")
    jdbc.stage_batch(batch.repartition(2), url, "STAGE", props)
    back = spark.read.jdbc(url, "STAGE", properties=props)
    assert sorted(r[1] for r in back.collect()) == [5.0, 7.5]


def test_streaming_totals_writer_stages_and_merges_by_key(spark, scratch_dir):
    url = f"jdbc:derby:memory:ledger{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    statements: list[str] = []
    targets = pipeline.Targets(spark, scratch_dir, database=jdbc.Database(url, statements.append, props))
    targets.create()
    assert sum(s.startswith("CREATE TABLE IF NOT EXISTS") for s in statements) == 4
    changed = spark.createDataFrame(
        [
            ("category", None, "home", None, None, 150.25),
            ("month", None, None, 2023, 3, 140.0),
            ("day", None, None, None, None, 51.25),
        ],
        "grain string, transaction_date date, category string, year int, month int, total_sales double",
    ).withColumn("transaction_date", F.lit("2023-01-01").cast("date"))
    pipeline.write_totals(targets)(changed, 0)
    merges = [s for s in statements if s.startswith("MERGE INTO")]
    assert sorted(m.split()[2] for m in merges) == ["sales_by_category", "sales_by_day", "sales_by_month"]
    staged = spark.read.jdbc(url, "sales_by_month_staging", properties=props).collect()
    assert [tuple(r) for r in staged] == [(2023, 3, 140.0)]
