"""Arrival delays on a hand-worked day."""

from __future__ import annotations

import datetime as dt
from ledgerline.plans import batch


def test_profile_counts_every_accepted_message(spark, data_dir):
    tables = f"{data_dir}/odd"
    profile = batch.late_sale_profile(spark, tables).collect()
    assert sum(r.sales for r in profile) == batch.decode_transactions(spark, tables).count()
    assert all(r.delay_p50 <= r.delay_p95 <= r.delay_p99 <= r.max_delay for r in profile)
