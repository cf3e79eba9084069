"""Helpers to compare Spark results with DuckDB statements of the expected rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = [
    "sale_messages",
    "product_catalogue",
    "stored_transactions",
    "search_docs",
    "stored_category_totals",
    "stored_month_totals",
    "stored_day_totals",
]

JSON_COLUMNS = {"doc", "msg_value_json"}


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, json_text: bool):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if json_text and isinstance(value, str):
        try:
            return json.dumps(_round_json(json.loads(value)), sort_keys=True)
        except ValueError:
            return value
    return value


def _round_json(obj):
    if isinstance(obj, dict):
        return {k: _round_json(v) for k, v in obj.items()}
    if isinstance(obj, list):
        return [_round_json(v) for v in obj]
    if isinstance(obj, float):
        return int(obj) if obj.is_integer() else round(obj, 6)
    return obj


def rows_of(records, columns, json_columns=()):
    out = []
    for rec in records:
        out.append(tuple(_norm(v, c in json_columns) for v, c in zip(rec, columns)))
    return Counter(out)


def assert_same(spark_df, con, sql: str, json_columns=()):
    columns = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], columns, json_columns)
    ref = con.execute(sql)
    ref_columns = [d[0] for d in ref.description]
    assert ref_columns == columns, (ref_columns, columns)
    want = rows_of(ref.fetchall(), columns, json_columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
