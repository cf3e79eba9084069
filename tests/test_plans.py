"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from ledgerline.operators import decode as dec
from ledgerline.operators import documents as doc
from ledgerline.plans import batch
from ledgerline.sources.keyed import KeyedTable

from .builders import messages, payload


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_scan_reads_two_columns_and_aggregates_map_side(spark, data_dir):
    plan = plan_of(batch.sales_by_day(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<seq:bigint,msg_value:string>" in plan
    # Partial and final aggregation around the shuffle on the date.
    assert len(re.findall(r"HashAggregate\(keys=\[transaction_date", plan)) == 2
    assert "SortAggregate" not in plan


def test_latest_version_is_limited_before_the_shuffle(spark, data_dir):
    plan = plan_of(batch.latest_transactions(spark, f"{data_dir}/sf0.001"))
    assert plan.count("WindowGroupLimit") == 2
    assert len(re.findall(r"Exchange hashpartitioning\(transaction_id", plan)) == 1


def test_running_totals_decode_once(spark, data_dir):
    plan = plan_of(batch.running_totals(spark, f"{data_dir}/sf0.001"))
    # The narrow decoded rows are checkpointed, so no JSON parse is repeated.
    assert "from_json" not in plan and "Generate" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(", plan)) >= 3


def test_category_totals_never_window_a_whole_category(spark, data_dir):
    plan = plan_of(batch.sales_by_category(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in plan


def test_decoding_is_compiled(spark, capsys):
    """The JVM interprets methods over 8,000 bytes, which takes several times as long."""
    dec.classify_messages(messages(spark, [payload()])).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_payloads_are_checked_without_rewriting_them(spark):
    assert "regexp_replace(msg_value" not in plan_of(dec.classify_messages(messages(spark, [payload()])))


def test_reindex_takes_only_documents_with_nested_dates_apart(spark):
    docs = spark.createDataFrame([("a", '{"transactionDate":0}')], "doc_id string, doc string")
    generated = [line for line in plan_of(doc.reindexed_or_rejected(docs)).splitlines() if "Generate" in line]
    assert generated and not any("map<string,variant>" in line or "MapType" in line for line in generated)


def test_keyed_tables_read_only_the_columns_asked_for(spark, scratch_dir):
    rows = spark.createDataFrame([("a", 1, "x")], "k string, n int, text string")
    table = KeyedTable(spark, f"{scratch_dir}/t", rows.schema, ["k"])
    table.create_if_missing(rows)
    table.merge(rows, 1)
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan_of(table.read().select("n")))
    assert len(scans) == 2 and not any("text" in scan for scan in scans)


def test_keyed_tables_are_compressed_well(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", spark.range(1).schema, ["id"])
    table.create_if_missing(spark.range(1))
    assert all(name.endswith(".zstd.parquet") for name in table.read().inputFiles())
