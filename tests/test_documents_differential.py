"""Randomised documents: reindex and drift agree with their DuckDB statements."""

from __future__ import annotations

import datetime as dt
import json
import random

import duckdb
import pandas as pd

from ledgerline.operators import documents as doc
from ledgerline.plans.batch_sql import INDEX_TABLE_DRIFT_SQL, STARTUP_REINDEX_SQL
from ledgerline.schema import TRANSACTION_SCHEMA

from .compare import assert_same

# Made-up rows for the test.
DATES = [1677974400000, 1672531200999, 1718446272123, -1, 0, None, "2024-01-01", 1.5e12, "absent"]


def random_row(rnd: random.Random, i: int):
    ts = dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 10**8), milliseconds=rnd.randint(0, 999))
    return (
        f"id{i}", rnd.randint(1, 5000), rnd.choice(["Crisp Speaker", "Café", None]), rnd.choice(["B", None]),
        rnd.choice(["audio", "Audio", " kitchen"]), round(rnd.uniform(1, 1000), 2), rnd.randint(0, 9),
        round(rnd.uniform(-50, 5000), 2), "USD", rnd.choice(["debit_card", None]), rnd.choice(["guest", "u1"]), ts,
    )


def as_doc(rnd: random.Random, row) -> str:
    camel = ["transactionId", "productId", "productName", "productBrand", "productCategory", "productPrice",
             "productQuantity", "totalAmount", "currency", "paymentMethod", "customerId", "transactionDate"]
    body = dict(zip(camel, row))
    body["transactionDate"] = int(row[11].replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    roll = rnd.random()
    if roll < 0.15:
        choice = rnd.choice(DATES)
        if choice == "absent":
            body.pop("transactionDate")
        else:
            body["transactionDate"] = choice
    elif roll < 0.3:
        field = rnd.choice(camel[1:11])
        body[field] = rnd.choice([None, "changed", 1, body.get(field)])
    elif roll < 0.35:
        body.pop(rnd.choice(camel[1:11]))
    return json.dumps(body, separators=(",", ":") if rnd.random() < 0.5 else (", ", ": "), ensure_ascii=rnd.random() < 0.5)


def test_random_documents_match_sql(spark):
    rnd = random.Random(7)
    rows = [random_row(rnd, i) for i in range(400)]
    table_rows = [r for r in rows if rnd.random() < 0.9]
    docs = [(r[0], as_doc(rnd, r), 1) for r in rows if rnd.random() < 0.9]
    docs.append(("broken", "{not json", 1))
    index = spark.createDataFrame(docs, "doc_id string, doc string, doc_version long")
    table = spark.createDataFrame(table_rows, TRANSACTION_SCHEMA)

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("docs_frame", pd.DataFrame(docs, columns=["doc_id", "doc", "doc_version"]))
    con.execute("CREATE VIEW search_docs AS SELECT * FROM docs_frame")
    table_frame = pd.DataFrame(table_rows, columns=[f.name for f in TRANSACTION_SCHEMA.fields])
    table_frame["transaction_date"] = pd.to_datetime(table_frame["transaction_date"]).dt.tz_localize("UTC")
    con.register("table_frame", table_frame)
    con.execute("CREATE VIEW stored_transactions AS SELECT * FROM table_frame")

    copied, _ = doc.reindex_documents(index)
    assert_same(copied, con, STARTUP_REINDEX_SQL, ("doc",))
    drift = doc.index_table_drift(index, table)
    assert_same(drift, con, INDEX_TABLE_DRIFT_SQL)
    statuses = {r.status for r in drift.collect()}
    assert statuses == {"only_in_index", "only_in_table", "differs"}
