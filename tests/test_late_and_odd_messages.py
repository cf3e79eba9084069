"""Messages that arrive out of order, and payloads at the edge of what is accepted."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import decode, documents, totals
from ledgerline.plans import batch
from ledgerline.schema import MESSAGE_SCHEMA
from ledgerline.streaming import derived, pipeline

SALE = {
    "transactionId": "t1", "productId": "7", "productName": "Lamp", "productBrand": None, "productCategory": "home",
    "productPrice": 5.0, "productQuantity": 1, "totalAmount": 5.0, "currency": "USD", "paymentMethod": "credit_card",
    "customerId": "c", "transactionDate": "2025-01-01",
}


def message(seq, payload=None, **changes):
    value = payload if payload is not None else json.dumps({**SALE, "transactionId": f"t{seq}", **changes})
    return (seq, f"t{seq}", value, "sales_topic", 0, seq, None)


def test_strict_payloads(spark):
    good = json.dumps(SALE)
    rows = [
        message(1, good + "}"), message(2, good + good), message(3, productId="12\n"),
        message(4, productId="000000000012"), message(5, totalAmount=1e17), message(6, good + " "),
    ]
    got = decode.decode_transactions(spark.createDataFrame(rows, MESSAGE_SCHEMA), on_error="quarantine")
    assert sorted((r.seq, r.product_id) for r in got.collect()) == [(4, 12), (5, 7), (6, 7)]
    assert totals.sales_by_month(got).first().total_sales == 1e17 + 10


def test_parts_may_land_in_any_order(spark, scratch_dir):
    parts = [[message(100_000, totalAmount=7.0)], [message(50_000), message(100_000, totalAmount=7.0)]]
    for number, part in enumerate(parts):
        spark.createDataFrame(part, MESSAGE_SCHEMA).write.parquet(f"{scratch_dir}/in/part={number}")
        stream = pipeline.read_message_files(spark, f"{scratch_dir}/in")
        for query in pipeline.start_sales_job(spark, stream, f"{scratch_dir}/out", f"{scratch_dir}/state", trigger=None):
            query.awaitTermination()
    targets = pipeline.Targets(spark, f"{scratch_dir}/out")
    assert sorted(r.transaction_id for r in targets.table("transactions").read().collect()) == ["t100000", "t50000"]
    for name in ("sales_by_day", "sales_by_month", "sales_by_category"):
        assert [r.total_sales for r in targets.read(name).collect()] == [12.0], name


def test_one_impossible_date_does_not_stop_a_reindex(spark):
    docs = spark.createDataFrame(
        [
            ("a", '{"transactionDate":999999999999999999}'), ("b", '{"transactionDate":0}'),
            ("c", '{"x":{"transactionDate":5},"transactionDate":"2025-01-01"}'), ("d", '{"transactionDate":0}}'),
            ("e", '{"x":{"transactionDate":5},"n":null,"transactionDate":1718446272123}'), ("f", None), ("g", "[1]"),
        ],
        "doc_id string, doc string",
    )
    copied, rejected = documents.reindex_documents(docs)
    assert {r.doc_id: json.loads(r.doc) for r in copied.collect()} == {
        "b": {"transactionDate": "1970-01-01T00:00:00"},
        "e": {"x": {"transactionDate": 5}, "n": None, "transactionDate": "2024-06-15T10:11:12"},
    }
    assert sorted(r.doc_id for r in rejected.collect()) == ["a", "c", "d", "f", "g"]


# Made up: one valid object with something after it, or with a value inside a value.
TAILS = [',"a":1', ',"closed":1}', ',"end":1}', ',"doc":1}', "}", "{}", " x", "]", ',"end":1,"doc":{}']


def test_nothing_may_follow_an_object(spark):
    good = json.dumps({**SALE, "productName": 'a } brace, "quoted\\" {', "productBrand": "x" * 200})
    nested = json.dumps({**SALE, "productBrand": {"a": [1]}})
    values = [good, f" {good}\n", nested, *(good + tail for tail in TAILS)]
    rows = spark.createDataFrame([message(i, value) for i, value in enumerate(values)], MESSAGE_SCHEMA)
    assert sorted(r.seq for r in decode.decode_transactions(rows, on_error="quarantine").collect()) == [0, 1]

    dated = json.dumps({"transactionDate": 5, "inner": {"text": "}" * 9000}})
    docs = [dated, f"{dated} ", *(dated + tail for tail in TAILS), "[1]", "1"]
    index = spark.createDataFrame([(str(i), doc) for i, doc in enumerate(docs)], "doc_id string, doc string")
    copied, rejected = documents.reindex_documents(index)
    assert sorted(r.doc_id for r in copied.collect()) == ["0", "1"]
    assert rejected.count() == len(docs) - 2


@pytest.mark.parametrize("amount", [1e17, 1e27, 1e300])
def test_large_amounts_stop_no_job(spark, scratch_dir, amount):
    rows = [message(1, totalAmount=0.1), message(2, totalAmount=amount), message(3, totalAmount=0.2)]
    rows += [message(4, json.dumps({**SALE, "transactionId": "t2", "totalAmount": amount}))]
    dump = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("log_time", F.lit("2025-01-05").cast("timestamp"))
    dump.write.parquet(f"{scratch_dir}/sale_messages.parquet")
    totals_so_far = {r.seq: r.category_total for r in batch.running_totals(spark, scratch_dir).collect()}
    assert totals_so_far == {1: 0.1, 2: amount, 3: amount, 4: 2 * amount}
    assert [r.extra_amount for r in batch.repeated_transaction_ids(spark, scratch_dir).collect()] == [amount]
    assert [r.current_total for r in batch.month_close_changes(spark, scratch_dir).collect()] == [amount]
    assert sum(r.total_sales for r in batch.customer_cohorts(spark, scratch_dir).collect()) == amount
    assert {r.grand_total for r in batch.grain_totals_check(spark, scratch_dir).collect()} == {amount, 2 * amount}
    assert {r.output: r.grand_total for r in batch.batch_backfill(spark, scratch_dir).collect()}["sales_by_day"] == 2 * amount

    stream = pipeline.read_message_files(spark, f"{scratch_dir}/sale_messages.parquet")
    derived.start_running_totals_query(stream, f"{scratch_dir}/run", f"{scratch_dir}/run-state", None).awaitTermination()
    streamed = spark.read.parquet(f"{scratch_dir}/run/rows").collect()
    assert {r.seq: r.category_total for r in streamed} == totals_so_far
    for query in derived.start_reconciled_totals_queries(stream, f"{scratch_dir}/days", f"{scratch_dir}/days-state", None):
        query.awaitTermination()
    assert [r.total_sales for r in derived.reconciled_day_totals(spark, f"{scratch_dir}/days").collect()] == [amount]


def test_ids_of_one_state_entry_keep_their_own_newest_version(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(derived, "ID_GROUPS", 1)
    parts = [
        [message(1, totalAmount=0.1), message(2, totalAmount=5.0), message(6, transactionId='q"ö', totalAmount=-1.5)],
        [message(4, transactionId="t1", totalAmount=0.3, transactionDate="2025-01-02"), message(6, transactionId='q"ö', totalAmount=-1.5)],
        [message(3, transactionId="t1", totalAmount=9.0, transactionDate="2025-01-03")],
    ]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch_dir}/landing/part={i}")
        stream = pipeline.read_message_files(spark, f"{scratch_dir}/landing")
        queries = derived.start_reconciled_totals_queries(stream, f"{scratch_dir}/days", f"{scratch_dir}/state", None)
        for query in queries:
            query.awaitTermination()
    days = {str(r.transaction_date): r.total_sales for r in derived.reconciled_day_totals(spark, f"{scratch_dir}/days").collect()}
    assert days == {"2025-01-01": 3.5, "2025-01-02": 0.3, "2025-01-03": 0.0}
    entries = {s["operatorName"]: s["numRowsTotal"] for s in queries[0].lastProgress["stateOperators"]}
    assert entries["applyInPandasWithState"] == 1
