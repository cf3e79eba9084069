"""The command line runs a batch job and drains the streaming job."""

from __future__ import annotations

from ledgerline.__main__ import batch_jobs, main
from ledgerline.streaming import pipeline

from .builders import golden_payloads, messages


def test_job_writes_its_result(spark, data_dir, scratch_dir):
    assert "sales_by_day" in batch_jobs() and "batch_backfill" in batch_jobs()
    main(["job", "sales_by_day", f"{data_dir}/sf0.001", "--output", f"{scratch_dir}/out"])
    assert spark.read.parquet(f"{scratch_dir}/out").columns == ["transaction_date", "total_sales"]


def test_stream_once_drains_the_landing_folder(spark, scratch_dir):
    messages(spark, golden_payloads()).write.parquet(f"{scratch_dir}/landing/part=0")
    main([
        "stream", "--source", f"{scratch_dir}/landing", "--targets", f"{scratch_dir}/targets",
        "--checkpoints", f"{scratch_dir}/checkpoints", "--once",
    ])
    targets = pipeline.Targets(spark, f"{scratch_dir}/targets")
    assert targets.table("transactions").read().count() == 5
    assert targets.read("sales_by_category").count() == 3
