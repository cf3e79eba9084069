"""Batch jobs on hand-worked messages and a hand-worked table (all values are made up)."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators import totals
from ledgerline.plans import batch

from .builders import golden_payloads, messages, payload


def land(spark, folder, values):
    messages(spark, values).write.parquet(f"{folder}/sale_messages.parquet")
    return folder


def test_backfill_counts_messages_in_totals_and_ids_in_tables(spark, scratch_dir):
    folder = land(spark, scratch_dir, [*golden_payloads(), None, "[1]"])
    got = {tuple(r) for r in batch.batch_backfill(spark, folder).collect()}
    assert got == {
        ("transactions", 5, 1100.65), ("transactions_index", 5, 1100.65), ("quarantine", 2, None),
        ("sales_by_category", 3, 1221.15), ("sales_by_month", 4, 1221.15), ("sales_by_day", 5, 1221.15),
    }


def test_rejects_are_counted_by_reason(spark, scratch_dir):
    folder = land(spark, scratch_dir, [payload(), None, "", "[1]", payload(drop=("transactionDate",))])
    got = {tuple(r) for r in batch.quarantine_summary(spark, folder).collect()}
    assert got == {("empty payload", 2), ("malformed JSON or not an object", 1), ("missing transactionDate", 1)}


def test_totals_rebuilt_from_a_table(spark):
    rows = [("home", dt.datetime(2025, 1, 31, 23, 59), 0.1), ("home", dt.datetime(2025, 2, 1), 0.2), ("Home", dt.datetime(2025, 2, 1), -1.0)]
    table = spark.createDataFrame(rows, "product_category string, transaction_date timestamp, total_amount double")
    last, first = dt.date(2025, 1, 31), dt.date(2025, 2, 1)
    assert {tuple(r) for r in totals.rebuild_totals_from_table(table).collect()} == {
        ("day", last, None, None, None, 0.1), ("day", first, None, None, None, -0.8),
        ("month", None, 2025, 1, None, 0.1), ("month", None, 2025, 2, None, -0.8),
        ("category", None, None, None, "home", 0.3), ("category", None, None, None, "Home", -1.0),
    }
