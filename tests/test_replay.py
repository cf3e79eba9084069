"""Repairing rejected messages and replaying them, on made-up payloads."""

from __future__ import annotations

import json

import pytest

from ledgerline.operators.decode import classify_messages
from ledgerline.plans.replay import replay_quarantine

from .builders import BASE, messages, payload


def renamed(**names: str) -> str:
    """The example payload with some fields under another name."""
    return json.dumps({names.get(name, name): value for name, value in BASE.items()})


RESCUED = {
    "unknown field": (payload(couponCode="X"), "t1"),
    "nested unknown field": (payload(extra={"TotalAmount": [1, {"productId": 2}]}), "t1"),
    "other case": (renamed(transactionId="TransactionID", totalAmount="TOTALAMOUNT"), "t1"),
    "last of several": (payload(drop=("transactionId",), TransactionId="a", TRANSACTIONID="b"), "b"),
    "right name first": (payload(TransactionId="other"), "t1"),
    "escaped letters": (payload().replace('"transactionId"', '"\\u0054ransaction\\u0049d"'), "t1"),
    "id from the key": (payload(transactionId=None), "key"),
    "name inside a text": (payload(productName='x "TOTALAMOUNT": 1', couponCode=1), "t1"),
}
REJECTED = {
    "no object": "[1]",
    "cut off": payload()[:-1],
    "text after the object": payload(couponCode=1) + ',"a":1',
    "single quotes": payload(couponCode=1).replace('"', "'"),
    "nested value": payload(couponCode=1, productName={"a": 1}),
    "list under another case": payload(drop=("currency",), Currency=["USD"]),
    "fraction": payload(couponCode=1, productQuantity=2.0),
    "bad date": payload(couponCode=1, transactionDate="soon"),
    "empty": "",
    "none": None,
}


def test_repairs(spark, scratch_dir):
    cases = {**{name: text for name, (text, _) in RESCUED.items()}, **REJECTED}
    rows = messages(spark, list(cases.values()), keys=["key"] * len(cases))
    found = {r.seq: r for r in replay_quarantine(rows.union(rows), scratch_dir).collect()}
    assert {name: found[i].transaction_id for i, name in enumerate(cases, 1) if i in found} == {
        name: expected for name, (_, expected) in RESCUED.items()
    }
    assert {r.total_amount for r in found.values()} == {100.0}
    left = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert sorted(r.seq for r in left) == list(range(len(RESCUED) + 1, len(cases) + 1))
    assert all(r.reason for r in left)


def test_a_replay_keeps_newer_versions_and_adds_every_amount(spark, scratch_dir):
    sent = [
        payload(transactionId="a", totalAmount=1, couponCode="X"),
        payload(transactionId="a", totalAmount=2),
        payload(transactionId="b", totalAmount=4),
        payload(transactionId="b", totalAmount=8, couponCode="X"),
        payload(transactionId="c", totalAmount=1e17, couponCode="X", productCategory="toys"),
        payload(transactionId="b", totalAmount=16, couponCode="X"),
    ]
    for _ in range(2):
        found = replay_quarantine(messages(spark, sent), scratch_dir).collect()
        assert {r.seq: r.is_latest for r in found} == {1: False, 4: False, 5: True, 6: True}
        table = spark.read.parquet(f"{scratch_dir}/transactions").collect()
        assert {r.transaction_id: r.total_amount for r in table} == {"a": 2, "b": 16, "c": 1e17}
        totals = spark.read.parquet(f"{scratch_dir}/sales_by_category").collect()
        assert {r.category: r.total_sales for r in totals} == {"home": 31, "toys": 1e17}


def test_nothing_to_repair(spark, scratch_dir):
    assert replay_quarantine(messages(spark, []), f"{scratch_dir}/1").count() == 0
    assert replay_quarantine(messages(spark, [payload()]), f"{scratch_dir}/2").count() == 0


@pytest.mark.parametrize("change", [lambda text: text.replace('"', "'"), lambda text: text.replace('"home"', "'home'")])
def test_single_quotes_are_not_json(spark, change):
    assert classify_messages(messages(spark, [change(payload())])).first().reason == "malformed JSON or not an object"
