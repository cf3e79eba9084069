"""Latest version per key: the state a keyed upsert leaves behind.

``row_number`` over the key, newest ``seq`` first, keeps one row. Spark plans
the ``= 1`` filter as a window group limit that is applied before the
shuffle as well as after it, so a key with many versions is cut down
map-side and does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import combine, parts, value
from ..schema import COLUMNS, MESSAGE_COLUMNS


def keep_latest(df: DataFrame, key: list[str], order: str = "seq") -> DataFrame:
    """One row per ``key``: the row with the highest ``order`` value."""
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_transactions(tx: DataFrame) -> DataFrame:
    """The last-arriving accepted version of each transaction id, with its ``seq``.

    Copies of a message are harmless here: they are identical, so whichever
    copy wins is the same row.
    """
    return keep_latest(tx, ["transaction_id"]).select(*COLUMNS, "seq")


def repeated_transaction_ids(tx: DataFrame) -> DataFrame:
    """Transaction ids with two or more accepted messages.

    ``tx`` holds decoded messages and may contain copies (equal ``seq``),
    which count once. ``versions`` counts distinct decoded contents (nulls
    equal); ``extra_amount`` is what the all-message totals count beyond the
    last version.

    Rows are first grouped by (id, content): every message of such a group
    has the same amount, so the group's sum is that amount times its number
    of distinct ``seq``. A second, much smaller grouping by id follows; no
    separate de-duplication shuffle is needed.
    """
    content = F.struct(*[F.col(c) for c in COLUMNS[1:]]).alias("_content")
    versions = tx.groupBy("transaction_id", content).agg(
        F.count_distinct("seq").alias("_n"),
        F.min("seq").alias("_first"),
        F.max("seq").alias("_last"),
        F.first(parts(F.col("total_amount"))).alias("_amount"),
    )
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("_n").alias("messages"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_seq"),
        F.max("_last").alias("last_seq"),
        combine(lambda amount: F.sum(amount * F.col("_n")), F.col("_amount")).alias("_all"),
        F.max_by("_amount", "_last").alias("_last_amount"),
    )
    return per_id.filter(F.col("messages") >= 2).select(
        "transaction_id",
        F.col("messages").cast("long").alias("messages"),
        "versions",
        "first_seq",
        "last_seq",
        value(combine(lambda a, b: a - b, F.col("_all"), F.col("_last_amount"))).alias("extra_amount"),
    )


def compact_topic(messages: DataFrame) -> DataFrame:
    """Log compaction: the last message per key, without keys ending in a tombstone.

    Messages without a key are dropped; payloads are not parsed.
    """
    keyed = messages.filter(F.col("msg_key").isNotNull())
    return keep_latest(keyed, ["msg_key"]).filter(F.col("msg_value").isNotNull()).select(
        *MESSAGE_COLUMNS
    )
