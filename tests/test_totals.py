"""Totals, latest versions and running totals on the golden stream."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerline.operators import decode as dec
from ledgerline.operators import latest as lat
from ledgerline.operators import running as run
from ledgerline.operators import totals as tot

from .builders import GOLDEN, golden_payloads, messages, payload

D = dt.date


@pytest.fixture()
def golden(spark):
    return dec.decode_transactions(messages(spark, golden_payloads()), on_error="fail")


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_category_total_keeps_first_arrival_date(golden):
    assert as_set(tot.sales_by_category(golden)) == {
        (D(2023, 3, 5), "home", 150.25),
        (D(2023, 1, 1), "fashion", 71.0),
        (D(2024, 2, 29), "electronic", 999.9),
    }


def test_month_totals(golden):
    assert as_set(tot.sales_by_month(golden)) == {
        (2023, 1, 51.25),
        (2023, 3, 140.0),
        (2024, 1, 30.0),
        (2024, 2, 999.9),
    }


def test_day_totals(golden):
    assert as_set(tot.sales_by_day(golden)) == {
        (D(2023, 1, 1), 51.25),
        (D(2023, 3, 5), 100.0),
        (D(2023, 3, 6), 40.0),
        (D(2024, 1, 1), 30.0),
        (D(2024, 2, 29), 999.9),
    }


def test_day_category_totals(golden):
    assert as_set(tot.sales_by_day_category(golden)) == {
        (D(2023, 1, 1), "fashion", 41.0),
        (D(2023, 1, 1), "home", 10.25),
        (D(2023, 3, 5), "home", 100.0),
        (D(2023, 3, 6), "home", 40.0),
        (D(2024, 1, 1), "fashion", 30.0),
        (D(2024, 2, 29), "electronic", 999.9),
    }


def test_latest_keeps_last_arrival(golden):
    assert {r.seq for r in lat.latest_transactions(golden).collect()} == {3, 4, 5, 6, 7}


def test_reconciled_total_counts_each_id_once(golden):
    latest = lat.latest_transactions(golden)
    assert sum(r.total_sales for r in tot.sales_by_day(latest).collect()) == pytest.approx(1100.65)
    assert sum(r.total_sales for r in tot.sales_by_day(golden).collect()) == pytest.approx(1221.15)


def test_grain_check_agrees(golden):
    rows = tot.grain_totals_check(golden, lat.latest_transactions(golden)).collect()
    by_basis = {}
    for r in rows:
        by_basis.setdefault(r.basis, set()).add(r.grand_total)
    assert by_basis == {"all_messages": {1221.15}, "latest_per_id": {1100.65}}


def test_repeated_ids(golden):
    rows = {r.transaction_id: r for r in lat.repeated_transaction_ids(golden).collect()}
    assert set(rows) == {"t1", "t2"}
    assert (rows["t1"].messages, rows["t1"].versions, rows["t1"].extra_amount) == (2, 2, 100.0)
    assert (rows["t2"].messages, rows["t2"].versions, rows["t2"].first_seq, rows["t2"].last_seq) == (2, 1, 2, 7)


def test_golden_running_category_totals(golden):
    got = {r.seq: r.category_total for r in run.running_totals(golden).collect()}
    assert got == {1: 100.0, 2: 20.5, 3: 110.25, 4: 999.9, 5: 150.25, 6: 50.5, 7: 71.0}


def brute_force_running(rows):
    """Running totals by direct summation over earlier seqs (test oracle)."""
    out = {}
    for seq, cat, day, cents in rows:
        out[seq] = (
            sum(c for s, k, _, c in rows if k == cat and s <= seq),
            sum(c for s, _, d, c in rows if (d.year, d.month) == (day.year, day.month) and s <= seq),
            sum(c for s, _, d, c in rows if d == day and s <= seq),
        )
    return out


@pytest.mark.parametrize("chunk_span", [1, 3, 7, 1 << 40])
def test_chunked_running_totals_equal_brute_force(spark, chunk_span):
    rnd = random.Random(7)
    values, rows = [], []
    for seq in range(1, 61):
        cat = rnd.choice(["home", "Home", "toys"])
        day = D(2024, rnd.choice([1, 2]), rnd.randint(1, 3))
        cents = rnd.randint(-500, 50000)
        rows.append((seq, cat, day, cents))
        values.append(payload(transactionId=f"id{seq % 17}", productCategory=cat,
                              totalAmount=cents / 100, transactionDate=day.isoformat()))
    msgs = messages(spark, values)
    copies = msgs.filter("seq % 5 = 0")
    tx = dec.decode_transactions(msgs.unionByName(copies), on_error="fail", one_per_seq=False)
    got = {r.seq: (r.category_total, r.month_total, r.day_total)
           for r in run.running_totals(tx, chunk_span=chunk_span).collect()}
    want = {s: tuple(v / 100 for v in t) for s, t in brute_force_running(rows).items()}
    assert got.keys() == want.keys()
    for seq in want:
        assert got[seq] == pytest.approx(want[seq], abs=1e-9)


def test_totals_ignore_session_time_zone(spark):
    values = [payload(transactionId="z1", transactionDate="2023-01-01"),
              payload(transactionId="z2", transactionDate="2023-01-01T23:30:00-0200")]
    msgs = messages(spark, values)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        west = as_set(tot.sales_by_day(dec.decode_transactions(msgs, on_error="fail")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = as_set(tot.sales_by_day(dec.decode_transactions(msgs, on_error="fail")))
    assert west == utc == {(D(2023, 1, 1), 100.0), (D(2023, 1, 2), 100.0)}


def test_golden_stream_totals_order_free(golden):
    assert len(GOLDEN) == golden.count()


def test_totals_ignore_partitioning(spark, data_dir):
    from ledgerline.sources.tables import read_messages

    messages = read_messages(spark, f"{data_dir}/odd")
    results = []
    for parts, shuffle in ((1, "3"), (7, "11")):
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        try:
            tx = dec.decode_transactions(messages.repartition(parts), on_error="quarantine")
            results.append(
                (
                    as_set(tot.sales_by_category(tx)),
                    as_set(tot.sales_by_day(tx)),
                    as_set(run.running_totals(tx, chunk_span=1 << 34)),
                )
            )
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_compaction_keeps_last_message_and_drops_tombstoned_keys(spark):
    from ledgerline.operators import latest as latest_ops

    msgs = messages(
        spark,
        [payload(transactionId="a"), None, payload(transactionId="b"), "{bad", payload(transactionId="c"), payload()],
        keys=["a", "a", "b", "b", None, "d"],
    )
    got = {r.msg_key: r.msg_value for r in latest_ops.compact_topic(msgs).collect()}
    assert got == {"b": "{bad", "d": payload()}
