"""Randomised payloads decode the same in Spark and in the DuckDB statement."""

from __future__ import annotations

import json
import random

from ledgerline.operators import decode as dec
from ledgerline.plans.batch_sql import DECODE_TRANSACTIONS_SQL, QUARANTINE_MESSAGES_SQL

from .builders import BASE, messages
from .compare import assert_same

# Made-up variants of each field, valid and invalid.
VARIANTS = {
    "transactionId": ["t-1", "T-1", " t 2 ", "", None, 7, "x" * 256, "ü-id"],
    "productId": ["9", 9, "-3", "007", "2147483647", "2147483648", "abc", 9.5, "", None, True],
    "productName": ["Oval Stool", "Café \"Noir\", 1L", "è", "", None, "y" * 255, "y" * 256],
    "productBrand": ["Marlo", None, "Ōmu"],
    "productCategory": ["home", " Audio", "Audio", "", None],
    "productPrice": [50.0, "12.5", 0, -1.25, "1e3", "NaN", "Infinity", "abc", None, 1e308],
    "productQuantity": [2, "3", 0, -1, 2.9, 2.0, "x", None],
    "totalAmount": [100.0, -5.0, "7.25", "NaN", None, 12, 0.005, 2.675],
    "currency": ["USD", "usd", None],
    "paymentMethod": ["credit_card", "gift_card", None],
    "customerId": ["user1", "guest", None, 42],
    "transactionDate": [
        "2023-03-05", "2024-02-29", "2023-02-30", "2023-13-01", "31/12/2025", "soon", "", None,
        "2024-06-15T10:11:12", "2024-06-15T10:11:12.123456", "2024-06-15T10:11:12.9",
        "2023-12-31T23:30:00.000-0200", "2025-03-24T05:30:00+05:30", "2025-03-24T05:30:00Z",
        "2025-03-24T24:00:00", "2025-03-24T05:30", "2025-03-24 05:30:00",
        1672531200000, -1000, 0, 253402300799999, 253402300800000, 9223372036854775807,
        "1672531200000", 1.5e12,
    ],
}


def random_payload(rnd: random.Random) -> str | None:
    roll = rnd.random()
    if roll < 0.03:
        return rnd.choice([None, "", "{bad", "[1]", '{"ping": true}', "null", "42"])
    body = dict(BASE)
    for name, options in VARIANTS.items():
        r = rnd.random()
        if r < 0.05:
            body.pop(name)
        elif r < 0.45:
            body[name] = rnd.choice(options)
    if rnd.random() < 0.03:
        body["couponCode"] = "X"
    if rnd.random() < 0.02:
        body["TransactionId"] = body.pop("transactionId", "t")
    text = json.dumps(body, ensure_ascii=rnd.random() < 0.5)
    return text.replace(": ", ":") if rnd.random() < 0.3 else text


def test_random_payloads_match_sql(spark):
    rnd = random.Random(20240615)
    values = [random_payload(rnd) for _ in range(600)]
    msgs = messages(spark, values)
    rows = [tuple(r) for r in msgs.collect()]
    import duckdb
    import pandas as pd

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    frame = pd.DataFrame(rows, columns=msgs.columns)
    con.register("sale_messages_frame", frame)
    con.execute("CREATE VIEW sale_messages AS SELECT * FROM sale_messages_frame")
    decoded = dec.decode_transactions(msgs, on_error="quarantine")
    assert_same(decoded, con, DECODE_TRANSACTIONS_SQL)
    quarantined = dec.quarantine_messages(msgs)
    assert_same(quarantined, con, QUARANTINE_MESSAGES_SQL)
    assert decoded.count() + quarantined.count() == len(values)
