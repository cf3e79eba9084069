"""Decoding accepts the producer's forms and rejects every listed fault."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from ledgerline.operators import decode as dec

from .builders import BASE, messages, payload


def decode_one(spark, value):
    rows = dec.decode_transactions(messages(spark, [value]), on_error="quarantine").collect()
    return rows[0] if rows else None


def reason_of(spark, value):
    rows = dec.quarantine_messages(messages(spark, [value])).collect()
    return rows[0]["reason"] if rows else None


@pytest.mark.parametrize(
    "changes,column,expected",
    [
        ({"productId": "9"}, "product_id", 9),
        ({"productId": 9}, "product_id", 9),
        ({"productQuantity": None}, "product_quantity", 0),
        ({"totalAmount": None}, "total_amount", 0.0),
        ({"productBrand": None}, "product_brand", None),
        ({"totalAmount": -5.0}, "total_amount", -5.0),
        ({"totalAmount": "12.5"}, "total_amount", 12.5),
        ({"transactionDate": "2023-01-01"}, "transaction_date", dt.datetime(2023, 1, 1)),
        ({"transactionDate": 1672531200000}, "transaction_date", dt.datetime(2023, 1, 1)),
        ({"transactionDate": "2024-06-15T10:11:12.123456"}, "transaction_date", dt.datetime(2024, 6, 15, 10, 11, 12, 123000)),
        ({"transactionDate": "2023-12-31T23:30:00.000-0200"}, "transaction_date", dt.datetime(2024, 1, 1, 1, 30)),
        ({"transactionDate": "2025-03-24T05:30:00.000+0530"}, "transaction_date", dt.datetime(2025, 3, 24)),
        ({"transactionDate": "2025-03-24T05:30:00+05:30"}, "transaction_date", dt.datetime(2025, 3, 24)),
        ({"transactionDate": "2025-03-24T05:30:00Z"}, "transaction_date", dt.datetime(2025, 3, 24, 5, 30)),
        ({"productName": "Café \"Noir\", 1L"}, "product_name", "Café \"Noir\", 1L"),
        ({"productCategory": " Audio"}, "product_category", " Audio"),
    ],
)
def test_accepted_forms(spark, changes, column, expected):
    row = decode_one(spark, payload(**changes))
    assert row is not None
    assert row[column] == expected


def test_missing_numbers_become_zero(spark):
    row = decode_one(spark, payload(drop=("productQuantity", "totalAmount", "productId", "productPrice")))
    assert (row.product_quantity, row.total_amount, row.product_id, row.product_price) == (0, 0.0, 0, 0.0)


def test_unicode_escape_is_decoded(spark):
    raw = '{"transactionId": "t9", "productName": "Cr\\u00e8me", "productCategory": "kitchen", "transactionDate": "2025-01-01"}'
    assert decode_one(spark, raw).product_name == "Crème"


@pytest.mark.parametrize(
    "value",
    [
        None,
        "",
        "{bad",
        "[1]",
        '{"ping": true}',
        payload(transactionDate="soon"),
        payload(transactionDate=None),
        payload(drop=("transactionDate",)),
        payload(transactionDate="2023-02-30"),
        payload(transactionDate="31/12/2025"),
        payload(transactionDate=9223372036854775807),
        payload(transactionId=None),
        payload(drop=("transactionId",)),
        payload(productCategory=None),
        payload(productId="abc"),
        payload(productId="99999999999"),
        payload(couponCode="X1"),
        json.dumps({("TransactionId" if k == "transactionId" else k): v for k, v in BASE.items()}),
        payload(productName="x" * 256),
        payload(productQuantity=2.9),
        payload(totalAmount="NaN"),
        payload(productPrice="Infinity"),
    ],
)
def test_rejected_payloads(spark, value):
    assert decode_one(spark, value) is None
    assert reason_of(spark, value)


def test_every_message_is_decoded_or_quarantined(spark):
    values = [payload(transactionId=f"t{i}") for i in range(5)] + ["", "[1]", payload(productId="abc")]
    msgs = messages(spark, values)
    accepted = {r.seq for r in dec.decode_transactions(msgs, on_error="quarantine").collect()}
    rejected = {r.seq for r in dec.quarantine_messages(msgs).collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == set(range(1, len(values) + 1))


def test_copies_count_once(spark):
    msgs = messages(spark, [payload()])
    doubled = msgs.unionByName(msgs)
    assert dec.decode_transactions(doubled, on_error="quarantine").count() == 1


def test_fail_mode_stops_on_a_reject(spark):
    msgs = messages(spark, [payload(), "{bad"])
    with pytest.raises((PySparkException, CapturedException)):
        dec.decode_transactions(msgs, on_error="fail").collect()


def test_fail_mode_passes_clean_input(spark):
    msgs = messages(spark, [payload(transactionId="a"), payload(transactionId="b")])
    assert dec.decode_transactions(msgs, on_error="fail").count() == 2
