"""Bring repaired messages from the quarantine into the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import decode as dec
from ..operators import latest as lat
from ..operators import totals as tot
from ..operators.replay import mark_latest, repair_messages
from ..operators.upsert import merge_by_key
from ..schema import COLUMNS, TRANSACTIONS_KEY
from ..sources.files import write_folder


def replay_quarantine(messages: DataFrame, folder: str) -> DataFrame:
    """Repair what the decoder rejects and write the tables with it to ``folder``.

    ``transactions`` takes a repaired message only if nothing newer is known of
    its transaction; ``sales_by_category``, ``sales_by_month`` and
    ``sales_by_day`` count all of them; ``quarantine`` keeps the rest. Every
    table is derived from the messages, so a replay that is repeated changes
    nothing. Returns the repaired transactions with ``seq`` and ``is_latest``.
    """
    classified = dec.classify_messages(messages)
    rejected = F.col("reason").isNotNull()
    texts = [F.when(rejected, F.col(name)).alias(name) for name in ("msg_key", "msg_value")]
    saved = write_folder(classified.select("seq", *texts, "reason", *COLUMNS), f"{folder}/decoded")
    accepted = saved.where(~rejected).select(*COLUMNS, "seq")
    quarantined = dec.one_row_per_seq(saved.where(rejected).select("seq", "msg_key", "msg_value"))

    repaired = repair_messages(quarantined, f"{folder}/repaired")
    write_folder(repaired.where(rejected).select("seq", "msg_key", "msg_value", "reason"), f"{folder}/quarantine")
    rescued = write_folder(mark_latest(repaired.where(~rejected), accepted), f"{folder}/rescued")

    stored = lat.latest_transactions(accepted).select(*COLUMNS)
    newer = rescued.where("is_latest").select(*COLUMNS)
    write_folder(merge_by_key(stored, newer, TRANSACTIONS_KEY), f"{folder}/transactions")
    columns = ["seq", "product_category", "transaction_date", "total_amount"]
    sales = dec.one_row_per_seq(accepted.select(*columns)).unionByName(rescued.select(*columns))
    for name, total in (
        ("sales_by_category", tot.sales_by_category),
        ("sales_by_month", tot.sales_by_month),
        ("sales_by_day", tot.sales_by_day),
    ):
        write_folder(total(sales), f"{folder}/{name}")
    return rescued
