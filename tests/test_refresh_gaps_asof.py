"""Totals kept up to date, gaps in the topic and totals at given moments, on made-up sales."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerline.operators import asof, decode, gaps, refresh, totals
from ledgerline.schema import MESSAGE_SCHEMA
from ledgerline.sources.runs import finished_runs

from .builders import payload


def sale(partition: int, offset: int, **changes):
    value = payload(transactionId=f"{partition}-{offset}", **changes)
    when = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=offset)
    return (offset * 65536 + partition, None, value, "sales_topic", partition, offset, when)


@pytest.fixture(scope="module")
def topic():
    draw = random.Random(4)
    dated = lambda: {"transactionDate": f"2025-01-0{draw.randint(1, 5)}", "totalAmount": draw.randint(-999, 9999) / 100}
    rows = [sale(p, o, productCategory=draw.choice(["home", "Home", "toys"]), **dated()) for p in (0, 1) for o in range(60)]
    rows += [sale(0, 40_000, **dated()), sale(1, 70_000, transactionDate="never")]
    return rows


def test_any_cut_of_the_topic_gives_the_same_totals(spark, scratch_dir, topic):
    rows = random.Random(1).sample(topic, len(topic))  # runs need not follow the offsets
    for end in (30, 31, 31, 90, len(rows)):
        part = spark.createDataFrame(rows[:end] + rows[:5], MESSAGE_SCHEMA)
        changed = refresh.refresh_totals(part, scratch_dir).collect()
        whole = {tuple(r[:2]): r.total_sales for r in refresh.stored_totals(spark, scratch_dir).collect()}
        accepted = decode.decode_transactions(part, on_error="quarantine")
        expected = {tuple(r[:2]): r.total_sales for r in totals.sales_by_day_category(accepted).collect()}
        assert whole == pytest.approx(expected)
        assert all(whole[r.transaction_date, r.category] == r.total_sales for r in changed)
    assert refresh.refresh_totals(part, scratch_dir).collect() == []


def test_a_run_that_failed_counts_for_nothing(spark, scratch_dir, topic):
    messages = spark.createDataFrame(topic, MESSAGE_SCHEMA)
    half = messages.limit(50).write.parquet
    half(f"{scratch_dir}/unfinished")
    source = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_dir}/unfinished/_SUCCESS")
    folders = source.getFileSystem(spark._jsc.hadoopConfiguration())
    folders.delete(source, False)
    folders.rename(source.getParent(), spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_dir}/run=0"))
    assert finished_runs(spark, scratch_dir) == []
    assert sum(r.new_sales for r in refresh.refresh_totals(messages, scratch_dir).collect()) == 121


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_gaps_equal_a_walk(spark, block):
    draw = random.Random(block)
    offsets = {p: sorted(draw.sample(range(100, 200), 60)) for p in (0, 3)}
    rows = [sale(p, o) for p, present in offsets.items() for o in present]
    found = gaps.lost_segments(spark.createDataFrame(rows + rows[:9], MESSAGE_SCHEMA), block).collect()
    walked = [(p, a + 1, b - 1, b - a - 1) for p, o in offsets.items() for a, b in zip(o, o[1:]) if b > a + 1]
    assert sorted(tuple(r[:4]) for r in found) == walked
    start = dt.datetime(2025, 1, 1)
    assert all(r.time_before == start + dt.timedelta(minutes=r.first_offset - 1) for r in found)
    assert all(r.time_after == start + dt.timedelta(minutes=r.last_offset + 1) for r in found)
    assert gaps.lost_segments(spark.createDataFrame([], MESSAGE_SCHEMA)).collect() == []


@pytest.mark.parametrize("rows", [10, 10_000])
def test_totals_as_of_equal_a_scan(spark, rows):
    draw = random.Random(rows)
    moment = lambda: dt.datetime(2025, 1, 1) + dt.timedelta(hours=draw.randint(0, 40))
    sales = [(draw.choice("aab"), draw.randint(-500, 900) / 100, moment()) for _ in range(150)]
    requests = [(i, draw.choice(["a", "a", "b", "A", None]), moment()) for i in range(80)]
    requests.append((80, "a", None))
    found = asof.category_totals_as_of(
        spark.createDataFrame(sales, "product_category string, total_amount double, log_time timestamp"),
        spark.createDataFrame(requests, "request_id int, category string, moment timestamp"),
        stretch_rows=rows,
    ).collect()
    assert len(found) == len(requests)
    for request, category, at, count, total in found:
        held = [amount for c, amount, when in sales if at and c == category and when <= at]
        assert (count, total) == (len(held), pytest.approx(sum(held))), request
