"""The sales job with recording stand-ins for database, search engine and console (all sales are made up)."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from ledgerline.schema import MESSAGE_SCHEMA
from ledgerline.streaming import pipeline

from .builders import payload


class Database:
    """Remembers rows by key and refuses each write so many times."""

    def __init__(self, refusals):
        self.refusals, self.refused, self.calls, self.rows = refusals, Counter(), [], {}

    def create(self, table, schema, key):
        self.calls.append(f"create {table}")

    def upsert(self, table, batch, key):
        self.refused[table] += 1
        if self.refused[table] <= self.refusals:
            raise ConnectionError("refused")
        self.refused[table] = 0
        self.rows.setdefault(table, {}).update({tuple(r[k] for k in key): r[-1] for r in batch.collect()})

    def delete(self, table, keys, key):
        for row in keys.collect():
            del self.rows[table][tuple(row[k] for k in key)]


class Search:
    """Remembers documents by index and id."""

    def __init__(self, spark, docs):
        self.spark, self.indexes, self.mappings = spark, {pipeline.INDEX: docs}, {}

    def declare(self, index, mapping):
        self.mappings[index] = mapping

    def write(self, docs, index):
        self.indexes.setdefault(index, {}).update({r.doc_id: r.doc for r in docs.select("doc_id", "doc").collect()})

    def read(self, index):
        return self.spark.createDataFrame(list(self.indexes[index].items()), "doc_id string, doc string")


def land(spark, folder, part, rows):
    made = [(seq, k, payload(transactionId=k, totalAmount=x, transactionDate=day), "t", 0, seq, None) for seq, k, x, day in rows]
    spark.createDataFrame(made, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/part={part}")
    return pipeline.read_message_files(spark, f"{folder}/in")


def drain(queries):
    for query in queries:
        query.awaitTermination()


def test_job_rides_out_failures_and_reindexes_the_live_index(spark, scratch_dir):
    database, search = Database(refusals=5), Search(spark, {"old": '{"transactionId":"old","transactionDate":0}'})
    targets = pipeline.Targets(spark, f"{scratch_dir}/out", database=database, search=search, retry_delay=0)
    stream = land(spark, scratch_dir, 0, [(1, "a", 5.0, "2025-01-01")])
    drain(pipeline.start_sales_job(spark, stream, targets, f"{scratch_dir}/state", trigger=None))
    assert [c for c in database.calls] == [f"create {name}" for name in pipeline.TABLES]
    assert list(database.rows["sales_by_month"].items()) == [((2025, 1), 5.0)] and ("a",) in database.rows["transactions"]
    assert set(search.indexes[pipeline.REINDEXED]) == {"old"} and "format" in str(search.mappings[pipeline.REINDEXED])
    drain(pipeline.start_sales_job(spark, stream, targets, f"{scratch_dir}/state", trigger=None))
    copied = {k: json.loads(d)["transactionDate"] for k, d in search.indexes[pipeline.REINDEXED].items()}
    assert copied == {"old": "1970-01-01T00:00:00", "a": "2025-01-01T00:00:00"}


def test_a_sixth_failure_is_final():
    calls = []

    def write():
        calls.append(1)
        raise ConnectionError("refused")

    with pytest.raises(ConnectionError):
        pipeline.with_retries(write, delay=0)
    assert len(calls) == 6


def test_older_messages_that_land_later_replace_nothing(spark, scratch_dir):
    parts = [[(30, "a", 7.0, "2025-02-02"), (31, "b", 1.0, "2025-02-02")], [(10, "a", 5.0, "2025-01-01"), (31, "b", 1.0, "2025-02-02")]]
    for number, part in enumerate(parts):
        stream = land(spark, scratch_dir, number, part)
        drain(pipeline.start_sales_job(spark, stream, f"{scratch_dir}/out", f"{scratch_dir}/state", trigger=None))
    targets = pipeline.Targets(spark, f"{scratch_dir}/out")
    assert {r.transaction_id: r.total_amount for r in targets.read("transactions").collect()} == {"a": 7.0, "b": 1.0}
    assert [(str(r.transaction_date), r.total_sales) for r in targets.read("sales_by_category").collect()] == [("2025-01-01", 13.0)]
    assert {str(r.transaction_date): r.total_sales for r in targets.read("sales_by_day").collect()} == {"2025-01-01": 5.0, "2025-02-02": 8.0}


def test_database_keeps_one_row_of_a_category_whose_first_sale_lands_late(spark, scratch_dir):
    database = Database(refusals=0)
    stored = (dt.date(2024, 5, 5), "home")
    database.rows["sales_by_category"] = {stored: 9.0}
    for number, rows in enumerate([[(30, "a", 7.0, "2025-02-02")], [(10, "b", 5.0, "2025-01-01")]]):
        targets = pipeline.Targets(spark, f"{scratch_dir}/out", database=database)
        stream = land(spark, scratch_dir, number, rows)
        drain([pipeline.start_totals_query(stream, targets, f"{scratch_dir}/state", trigger=None)])
    assert database.rows["sales_by_category"] == {stored: 9.0, (dt.date(2025, 1, 1), "home"): 12.0}


def test_console_prints_each_sale_once_across_restarts(spark, scratch_dir):
    printed = f"{scratch_dir}/printed"

    def show(row):
        with open(printed, "a") as out:
            out.write(row[0] + "\n")

    for number, rows in enumerate([[(1, "a", 5.0, "2025-01-01")], [(1, "a", 5.0, "2025-01-01"), (2, "b", 5.0, "2025-01-01")]]):
        stream = land(spark, scratch_dir, number, rows)
        drain([pipeline.start_console_query(stream, f"{scratch_dir}/console", trigger=None, show=show)])
    with open(printed) as lines:
        assert sorted(json.loads(line)["transaction_id"] for line in lines) == ["a", "b"]
