"""Versions, month closes and drift reports on hand-worked sales (all values are made up)."""

from __future__ import annotations

import datetime as dt
import random

from ledgerline.operators import decode, history, latest, totals
from ledgerline.schema import MESSAGE_SCHEMA

from .builders import payload

JAN, FEB = dt.datetime(2025, 1, 20), dt.datetime(2025, 2, 5)


def sales(spark):
    """One sale re-sent, corrected and set back; one moved to another month; one late; one refund."""
    rows = [
        ("a", 10.0, "2025-01-02", JAN), ("a", 10.0, "2025-01-02", JAN), ("a", 12.5, "2025-01-02", FEB), ("a", 10.0, "2025-01-02", FEB),
        ("b", 5.0, "2025-01-03", JAN), ("b", 5.0, "2025-02-01", FEB),
        ("c", 7.0, "2025-01-04", FEB), ("d", -1.1, "2025-01-05", JAN),
    ]
    made = [
        (i, k, payload(transactionId=k, totalAmount=x, transactionDate=day, customerId=k if k != "d" else "a"), "t", 0, i, at)
        for i, (k, x, day, at) in enumerate(rows)
    ]
    return spark.createDataFrame(made + made[:1], MESSAGE_SCHEMA)


def test_versions_skip_retries_and_keep_returning_contents(spark):
    got = history.transaction_history(sales(spark)).where("transaction_id = 'a'").orderBy("version").collect()
    assert [(r.version, r.total_amount, r.first_seq, r.valid_from, r.valid_to) for r in got] == [
        (1, 10.0, 0, JAN, FEB), (2, 12.5, 2, FEB, FEB), (3, 10.0, 3, FEB, None),
    ]


def test_versions_do_not_depend_on_chunks(spark):
    draw = random.Random(7)
    sent = [(draw.choice("aaaaab"), draw.choice([1.0, 1.0, 1.0, 2.0])) for _ in range(300)]
    rows = spark.createDataFrame(
        [(i, None, payload(transactionId=k, totalAmount=x), "t", 0, i, JAN + dt.timedelta(hours=i)) for i, (k, x) in enumerate(sent)],
        MESSAGE_SCHEMA,
    )
    expected = set()
    for key in "ab":
        mine = [(i, x) for i, (k, x) in enumerate(sent) if k == key]
        firsts = [mine[n] for n in range(len(mine)) if n == 0 or mine[n][1] != mine[n - 1][1]]
        ends = [JAN + dt.timedelta(hours=i) for i, _ in firsts[1:]] + [None]
        expected |= {(key, n, x, i, end) for n, ((i, x), end) in enumerate(zip(firsts, ends), 1)}
    for span in (1, 3, 40, 1000):
        got = history.transaction_history(rows, span).collect()
        assert {(r.transaction_id, r.version, r.total_amount, r.first_seq, r.valid_to) for r in got} == expected
        assert len(got) == len(expected)


def test_months_change_by_late_sales_and_corrections(spark):
    got = {tuple(r) for r in history.month_close_changes(sales(spark)).collect()}
    assert got == {(2025, 1, 13.9, 7.0, -5.0, 15.9), (2025, 2, 5.0, 0.0, 0.0, 5.0)}


def test_cohorts_count_each_customer_once(spark):
    current = latest.latest_transactions(decode.decode_transactions(sales(spark)))
    got = {tuple(r) for r in history.customer_cohorts(current).collect()}
    assert got == {(dt.date(2025, 1, 1), 0, 2, 15.9), (dt.date(2025, 2, 1), 0, 1, 5.0)}


def test_drift_starts_at_half_a_cent(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "year int, month int, total_sales double")

    stored = table((1, 1, 1000.005), (1, 2, 1000.004), (1, 3, 1.0), (1, 4, 1e30), (1, 6, 1e30))
    computed = table((1, 1, 1000.0), (1, 2, 1000.0), (1, 4, 1e30), (1, 5, 2.0), (1, 6, 2e30))
    got = {tuple(r)[1:] for r in totals.totals_drift(stored, computed, ["year", "month"]).collect()}
    assert got == {(1, 1000.005, 1000.0), (3, 1.0, None), (5, None, 2.0), (6, 1e30, 2e30)}
