"""Small hand-built inputs for the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from ledgerline.schema import MESSAGE_SCHEMA

BASE = {
    "transactionId": "t1",
    "productId": "9",
    "productName": "Oval Stool",
    "productBrand": "Marlo",
    "productCategory": "home",
    "productPrice": 50.0,
    "productQuantity": 2,
    "totalAmount": 100.0,
    "currency": "USD",
    "paymentMethod": "credit_card",
    "customerId": "user1",
    "transactionDate": "2023-03-05",
}


def payload(drop: tuple[str, ...] = (), **changes) -> str:
    """The example payload with fields changed or removed."""
    body = {k: v for k, v in BASE.items() if k not in drop}
    body.update(changes)
    return json.dumps(body)


def messages(spark, values: list[str | None], first_seq: int = 1, keys=None):
    """Message rows with consecutive seq numbers."""
    when = dt.datetime(2025, 1, 1)
    rows = []
    for i, value in enumerate(values):
        seq = first_seq + i
        key = keys[i] if keys is not None else _key_of(value)
        rows.append((seq, key, value, "sales_topic", 0, seq, when))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _key_of(value: str | None) -> str | None:
    try:
        body = json.loads(value) if value else None
    except ValueError:
        return None
    return body.get("transactionId") if isinstance(body, dict) else None


# The golden stream: seven sales with late dates, a correction and a copy.
GOLDEN = [
    (1, "t1", "home", 100.00, "2023-03-05"),
    (2, "t2", "fashion", 20.50, "2023-01-01"),
    (3, "t3", "home", 10.25, "2023-01-01"),
    (4, "t4", "electronic", 999.90, "2024-02-29"),
    (5, "t1", "home", 40.00, "2023-03-06"),
    (6, "t5", "fashion", 30.00, "2024-01-01"),
    (7, "t2", "fashion", 20.50, "2023-01-01"),
]


def golden_payloads() -> list[str]:
    return [
        payload(transactionId=tid, productCategory=cat, totalAmount=amount, transactionDate=day)
        for _, tid, cat, amount, day in GOLDEN
    ]
