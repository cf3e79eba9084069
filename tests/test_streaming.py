"""The streaming job on the golden stream: restarts, copies and replays."""

from __future__ import annotations

import datetime as dt
import os

from ledgerline.operators import decode as dec
from ledgerline.operators import totals as tot
from ledgerline.streaming import derived, pipeline

from .builders import golden_payloads, messages

D = dt.date


def land(spark, folder, values, first_seq, name):
    messages(spark, values, first_seq=first_seq).write.mode("overwrite").parquet(f"{folder}/landing/{name}")


def drain(queries):
    for q in queries:
        q.awaitTermination()
    return queries


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_sales_job_resumes_and_matches_batch(spark, scratch_dir):
    values = golden_payloads()
    land(spark, scratch_dir, values[:4], 1, "part=0")
    targets_dir, checkpoints = f"{scratch_dir}/targets", f"{scratch_dir}/checkpoints"

    def run():
        stream = pipeline.read_message_files(spark, f"{scratch_dir}/landing")
        return drain(pipeline.start_sales_job(spark, stream, targets_dir, checkpoints, trigger=None))

    first = run()
    # Batch 2 repeats seq 4 (a copy) and adds seq 5-7.
    land(spark, scratch_dir, values[3:], 4, "part=1")
    run()
    # A restart with nothing new writes nothing.
    versions = pipeline.Targets(spark, targets_dir).table("sales_by_day").committed_versions()
    run()
    targets = pipeline.Targets(spark, targets_dir)
    assert targets.table("sales_by_day").committed_versions() == versions
    assert as_set(targets.read("sales_by_category")) == {
        (D(2023, 3, 5), "home", 150.25),
        (D(2023, 1, 1), "fashion", 71.0),
        (D(2024, 2, 29), "electronic", 999.9),
    }
    assert as_set(targets.table("sales_by_day").read()) == {
        (D(2023, 1, 1), 51.25),
        (D(2023, 3, 5), 100.0),
        (D(2023, 3, 6), 40.0),
        (D(2024, 1, 1), 30.0),
        (D(2024, 2, 29), 999.9),
    }
    table = targets.table("transactions").read()
    assert table.count() == 5
    assert {r.total_amount for r in table.filter("transaction_id = 't1'").collect()} == {40.0}
    assert targets.table("transactions_index").read().count() == 5
    assert first[0].lastProgress is not None

    # Replaying the last micro-batch of the records query rewrites the same version.
    before = as_set(targets.table("transactions").read())
    replayed = messages(spark, values[3:], first_seq=4)
    last = max(targets.table("transactions").committed_versions())
    start = spark.read.json(f"{checkpoints}/records/table_versions").first()["start"]
    pipeline.write_records(targets, start)(dec.classify_messages(replayed), last - start - 1)
    assert as_set(targets.table("transactions").read()) == before


def test_streamed_totals_equal_batch_totals(spark, scratch_dir):
    values = golden_payloads()
    for i, (lo, hi) in enumerate([(0, 2), (2, 5), (5, 7)]):
        land(spark, scratch_dir, values[lo:hi], lo + 1, f"part={i}")
        stream = pipeline.read_message_files(spark, f"{scratch_dir}/landing")
        drain([
            derived.start_day_category_query(stream, f"{scratch_dir}/dc", f"{scratch_dir}/ck-dc", None),
            derived.start_running_totals_query(stream, f"{scratch_dir}/run", f"{scratch_dir}/ck-run", None),
            *derived.start_reconciled_totals_queries(
                stream, f"{scratch_dir}/rec", f"{scratch_dir}/ck-rec", None
            ),
            derived.start_quarantine_query(stream, f"{scratch_dir}/q", f"{scratch_dir}/ck-q", None),
        ])
    batch = dec.decode_transactions(messages(spark, values), on_error="fail")
    assert as_set(derived.day_category_table(spark, f"{scratch_dir}/dc").read()) == as_set(
        tot.sales_by_day_category(batch)
    )
    running = {r.seq: r.category_total for r in spark.read.parquet(f"{scratch_dir}/run/rows").collect()}
    assert running == {1: 100.0, 2: 20.5, 3: 110.25, 4: 999.9, 5: 150.25, 6: 50.5, 7: 71.0}
    reconciled = as_set(derived.reconciled_day_totals(spark, f"{scratch_dir}/rec"))
    assert reconciled == {
        (D(2023, 3, 5), 0.0),
        (D(2023, 1, 1), 30.75),
        (D(2024, 2, 29), 999.9),
        (D(2023, 3, 6), 40.0),
        (D(2024, 1, 1), 30.0),
    }
    assert not os.path.exists(f"{scratch_dir}/q") or spark.read.parquet(f"{scratch_dir}/q").count() == 0


def test_new_checkpoint_recomputes_and_overwrites(spark, scratch_dir):
    values = golden_payloads()
    land(spark, scratch_dir, values, 1, "part=0")
    targets_dir = f"{scratch_dir}/targets"

    def run(checkpoints):
        stream = pipeline.read_message_files(spark, f"{scratch_dir}/landing")
        drain(pipeline.start_sales_job(spark, stream, targets_dir, checkpoints, trigger=None))
        targets = pipeline.Targets(spark, targets_dir)
        return (
            as_set(targets.read("sales_by_category")),
            as_set(targets.table("sales_by_day").read()),
            as_set(targets.table("transactions").read()),
        )

    first = run(f"{scratch_dir}/checkpoint-a")
    second = run(f"{scratch_dir}/checkpoint-b")
    assert first == second
    assert (D(2023, 3, 5), "home", 150.25) in second[0]


def test_fail_mode_stops_the_stream(spark, scratch_dir):
    import pytest
    from pyspark.errors import StreamingQueryException

    land(spark, scratch_dir, golden_payloads()[:2] + ["{bad"], 1, "part=0")
    stream = pipeline.read_message_files(spark, f"{scratch_dir}/landing")
    queries = pipeline.start_sales_job(
        spark, stream, f"{scratch_dir}/targets", f"{scratch_dir}/checkpoints", trigger=None, on_error="fail"
    )
    for query in queries:
        with pytest.raises(StreamingQueryException):
            query.awaitTermination()
