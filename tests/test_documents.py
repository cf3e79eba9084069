"""Search documents: encoding, reindexing, merging and drift."""

from __future__ import annotations

import json

from ledgerline.operators import decode as dec
from ledgerline.operators import documents as doc

from .builders import messages, payload


def test_encode_matches_example(spark):
    tx = dec.decode_transactions(messages(spark, [payload()]), on_error="fail")
    row = doc.encode_documents(tx).collect()[0]
    assert row.id == "t1"
    assert json.loads(row.doc) == {
        "transactionId": "t1", "productId": 9, "productName": "Oval Stool", "productBrand": "Marlo",
        "productCategory": "home", "productPrice": 50.0, "productQuantity": 2, "totalAmount": 100.0,
        "currency": "USD", "paymentMethod": "credit_card", "customerId": "user1",
        "transactionDate": 1677974400000,
    }


def test_encode_keeps_nulls(spark):
    tx = dec.decode_transactions(messages(spark, [payload(productBrand=None)]), on_error="fail")
    body = json.loads(doc.encode_documents(tx).collect()[0].doc)
    assert "productBrand" in body and body["productBrand"] is None


def docs(spark, dates):
    rows = []
    for i, date in enumerate(dates):
        body = json.loads(payload(transactionId=f"d{i}"))
        body["productId"] = 9
        text = json.dumps(body)
        if date is not None:
            text = text.replace('"transactionDate": "2023-03-05"', f'"transactionDate": {date}')
        else:
            text = text.replace(', "transactionDate": "2023-03-05"', "")
        rows.append((f"d{i}", text, 1))
    return spark.createDataFrame(rows, "doc_id string, doc string, doc_version long")


def test_reindex_rewrites_dates(spark):
    source = docs(spark, ["1677974400000", "1672531200999", "1718446272123", "-1", "null", '"2024-01-01"', "1.5e12", None])
    copied, rejected = doc.reindex_documents(source)
    got = {r.doc_id: json.loads(r.doc)["transactionDate"] for r in copied.collect()}
    assert got == {
        "d0": "2023-03-05T00:00:00",
        "d1": "2023-01-01T00:00:00",
        "d2": "2024-06-15T10:11:12",
        "d3": "1969-12-31T23:59:59",
    }
    assert {r.doc_id for r in rejected.collect()} == {"d4", "d5", "d6", "d7"}
    # Other fields are untouched and a rerun changes nothing.
    again, _ = doc.reindex_documents(source)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, copied.collect()))
    first = json.loads(copied.filter("doc_id = 'd0'").collect()[0].doc)
    assert first["productName"] == "Oval Stool" and first["productId"] == 9


def test_reindex_of_empty_source_is_empty(spark):
    copied, rejected = doc.reindex_documents(spark.createDataFrame([], "doc_id string, doc string"))
    assert copied.count() == 0 and rejected.count() == 0


def test_merge_bumps_versions(spark):
    index = spark.createDataFrame([("a", "{}", 3), ("b", "{}", 1)], "doc_id string, doc string, doc_version long")
    new = spark.createDataFrame([("a", '{"x":1}'), ("c", '{"y":2}')], "id string, doc string")
    got = {r.doc_id: (r.doc, r.doc_version) for r in doc.merge_documents(index, new).collect()}
    assert got == {"a": ('{"x":1}', 4), "b": ("{}", 1), "c": ('{"y":2}', 1)}


def test_drift_statuses(spark):
    tx = dec.decode_transactions(
        messages(spark, [payload(transactionId="same"), payload(transactionId="diff"), payload(transactionId="tab")]),
        on_error="fail",
    ).drop("seq")
    encoded = doc.encode_documents(tx.filter("transaction_id != 'tab'"))
    index = encoded.selectExpr(
        "id AS doc_id",
        "CASE WHEN id = 'diff' THEN replace(doc, '\"USD\"', '\"EUR\"') ELSE doc END AS doc",
    ).unionByName(spark.createDataFrame([("idx", "{}")], "doc_id string, doc string"))
    got = {r.transaction_id: r.status for r in doc.index_table_drift(index, tx).collect()}
    assert got == {"diff": "differs", "tab": "only_in_table", "idx": "only_in_index"}


def test_documents_are_split_after_one_parse(spark):
    rows = [("a", '{"transactionDate":1000,"n":1}'), ("b", '{"transactionDate":"x"}'), ("c", "no JSON")]
    both = doc.reindexed_or_rejected(spark.createDataFrame(rows, "doc_id string, doc string"))
    copied, rejected = doc.split_reindexed(both)
    assert [tuple(r) for r in copied.collect()] == [("a", '{"transactionDate":"1970-01-01T00:00:01","n":1}')]
    assert {(r.doc_id, r.doc) for r in rejected.collect()} == set(rows[1:])
