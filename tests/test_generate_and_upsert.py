"""Synthetic transactions and keyed upserts."""

from __future__ import annotations

import datetime as dt

from .builders import messages


def catalogue(spark):
    # Made-up products for the test.
    rows = [(i, f"item {i}", ["home", "toys", "audio"][i % 3], None if i % 4 == 0 else f"brand{i}")
            for i in range(1, 13)]
    return spark.createDataFrame(rows, "product_id long, product_name string, product_category string, product_brand string")


def table(spark, rows):
    return spark.createDataFrame(rows, "k string, v int, w string")


def test_keyed_table_writes_changes_and_compacts(spark, scratch_dir):
    import os

    from ledgerline.sources.keyed import KeyedTable
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, t) for c, t in (("k", T.StringType()), ("v", T.IntegerType()), ("n", T.LongType()))])
    keyed = KeyedTable(spark, f"{scratch_dir}/t", schema, ["k"], keep_versions=2, compact_every=3, counter="n")
    keyed.create_if_missing(spark.range(1000).selectExpr("'x' || id AS k", "0 AS v", "5L AS n"))

    def write(version):
        keyed.merge(spark.createDataFrame([("a", version, 1), (f"x{version}", None, 1)], schema), version)

    for version in range(1, 8):
        write(version)
    # One write holds its own rows only; two whole tables and what followed them stay.
    assert spark.read.parquet(f"{scratch_dir}/t/changes/version=7").count() == 2
    assert sorted(os.listdir(f"{scratch_dir}/t/whole")) == ["version=3", "version=6"]
    for replayed in (None, 7, 6):
        if replayed:
            write(replayed)
        rows = {r.k: (r.v, r.n) for r in keyed.read().collect()}
        assert len(rows) == 1001 and rows["a"] == (7, 7) and rows["x7"] == (None, 6) and rows["x8"] == (0, 5)
    assert {r.k: r.v for r in keyed.base_for(7).collect()}["a"] == 6
