"""Every batch job equals its DuckDB statement of the expected rows on small tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import batch
from ledgerline.plans.batch_sql import BATCH_SQL

from .compare import assert_same, duck

JSON_COLUMNS = {
    "encode_documents": ("doc",),
    "index_documents_merge": ("doc",),
    "startup_reindex": ("doc",),
    "reindex_changes": ("doc",),
    "publish_transactions": ("msg_value",),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BATCH_SQL))
def test_job_matches_sql(spark, data_dir, tables, name):
    tables_dir = f"{data_dir}/{tables}"
    result = getattr(batch, name)(spark, tables_dir)
    assert_same(result, duck(tables_dir), BATCH_SQL[name], JSON_COLUMNS.get(name, ()))
