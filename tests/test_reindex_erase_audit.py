"""Copying changed documents, erasing customers and comparing saved totals, on made-up rows."""

from __future__ import annotations

import json

from ledgerline.operators import erase, payload_fields, reindex
from ledgerline.schema import TRANSACTION_SCHEMA
from ledgerline.streaming import audit, pipeline

from .builders import golden_payloads, messages, payload

INDEX = "doc_id string, doc string, doc_version long"


def test_only_changed_documents_are_copied(spark, scratch_dir):
    def copy(*docs):
        live = spark.createDataFrame([(i, json.dumps({"transactionDate": d}), v) for i, d, v in docs], INDEX)
        found = {r.doc_id: (r.action, r.doc_version) for r in reindex.copy_changes(live, scratch_dir).collect()}
        return found, {r.doc_id: json.loads(r.doc)["transactionDate"][:4] for r in reindex.target(spark, scratch_dir).collect()}

    first = [("a", 0, 1), ("b", None, 1), ("c", 0, 4)]
    assert copy(*first) == ({"a": ("added", 1), "c": ("added", 4)}, {"a": "1970", "c": "1970"})
    assert copy(*first)[0] == {}
    later = [("a", 10**12, 2), ("b", 0, 2), ("c", "text", 5), ("d", 0, 1)]
    changed = {"a": ("replaced", 2), "b": ("added", 2), "d": ("added", 1)}
    assert copy(*later) == (changed, {"a": "2001", "b": "1970", "d": "1970"})
    assert [r.doc_id for r in reindex.rejected(spark, scratch_dir).collect()] == ["c"]
    assert copy(("c", 0, 6))[0] == {"c": ("added", 6)}


def test_erased_customers_are_gone(spark, scratch_dir):
    repeated = '{"customerId":"user2","customerId":"user1","n":1.50}'
    values = [payload(), payload(customerId="User1"), payload(customerId=None), repeated, "[1]", None, "user1"]
    topic = messages(spark, values).union(messages(spark, values[:1]))
    table = spark.createDataFrame([("t1", *[None] * 9, "user1", None), ("t2", *[None] * 11)], TRANSACTION_SCHEMA)
    index = spark.createDataFrame([("t1", payload(), 1), ("t2", payload(customerId="other"), 1)], INDEX)
    listed = spark.createDataFrame([("user1",), ("user1",), (None,)], "customer_id string")
    found = {(r.store, r.record_id): json.loads(r.content) for r in
             erase.erase_customers(listed, topic, table, index, f"{scratch_dir}/1").collect()}
    assert set(found) == {("topic", "1"), ("topic", "4"), ("table", "t1"), ("index", "t1")}
    assert found["topic", "1"] == found["index", "t1"] == json.loads(payload(customerId=None))
    assert found["topic", "4"] == {"customerId": None, "n": 1.5}
    topic, table, index = (spark.read.parquet(f"{scratch_dir}/1/{name}") for name in ("topic", "table", "index"))
    assert (topic.count(), table.count(), index.count()) == (8, 2, 2)
    assert erase.erase_customers(listed, topic.drop("erased"), table.drop("erased"), index.drop("erased"), f"{scratch_dir}/2").count() == 0


def test_list_of_customers_is_computed_once(spark, scratch_dir):
    seen = spark.sparkContext.accumulator(0)

    def count(parts):
        for part in parts:
            seen.add(len(part))
            yield part

    customers = spark.createDataFrame([("c1",)], "customer_id string").coalesce(1).mapInPandas(count, "customer_id string")
    table = spark.createDataFrame([], TRANSACTION_SCHEMA)
    index = spark.createDataFrame([], "doc_id string, doc string")
    erase.erase_customers(customers, messages(spark, [payload()]), table, index, scratch_dir).collect()
    assert seen.value == 1


def test_repeated_names_count_by_their_last_value(spark):
    rows = messages(spark, ['{"a":1,"a":"x","b":{"c":1}}', '{"a":"y"}', '{"a":2}} ', "[]"])
    found = payload_fields.payload_field_drift(rows).collect()
    assert sorted((r.field, r.type, r.messages, r.known, r.is_new) for r in found) == [
        ("a", "string", 2, False, True),
        ("b", "object", 1, False, True),
    ]


def test_audit_finds_what_was_not_written(spark, scratch_dir):
    messages(spark, golden_payloads()).write.parquet(f"{scratch_dir}/in")
    stream = pipeline.read_message_files(spark, f"{scratch_dir}/in")
    targets = pipeline.Targets(spark, f"{scratch_dir}/out")
    targets.create()
    pipeline.start_totals_query(stream, targets, f"{scratch_dir}/state", trigger=None).awaitTermination()
    saved = audit.saved_totals(spark, f"{scratch_dir}/state")
    tables = {name: targets.read(name) for name, _ in audit.GRAINS.values()}
    assert audit.unwritten_totals(saved, tables).collect() == []
    tables["sales_by_category"] = tables["sales_by_category"].replace(999.90, 999.89, ["total_sales"])
    tables["sales_by_month"] = tables["sales_by_month"].where("year <> 2023 OR month <> 1")
    found = audit.unwritten_totals(saved, tables).collect()
    assert [(r.grain, r.category, r.year, r.month, r.saved_total, r.stored_total) for r in found] == [
        ("category", "electronic", None, None, 999.90, 999.89),
        ("month", None, 2023, 1, 51.25, None),
    ]
