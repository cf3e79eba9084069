"""Running totals: each message's category, month and day total so far.

A plain cumulative window partitioned by category would put a whole category
in one task, and a category can hold a third of all sales. Instead ``seq`` is
cut into chunks. Within a (key, chunk) partition the window is small; the
totals of earlier chunks of the same key come from a compact table of chunk
sums (a partial aggregation) with a prefix sum over chunks, joined back on
(key, chunk).

The narrow decoded rows are saved once in the checkpoint folder, so the
three grains and their chunk sums read that copy instead of decoding the
messages again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.money import combine, parts, value
from ..session import cut_lineage

# Messages per chunk the chunk width aims at.
TARGET_CHUNK_ROWS = 1 << 20

GRAINS = (
    ("category_total", ["product_category"]),
    ("month_total", ["_year", "_month"]),
    ("day_total", ["_day"]),
)


def choose_chunk_span(messages: DataFrame, target_rows: int = TARGET_CHUNK_ROWS) -> int:
    """A ``seq`` width that gives chunks of about ``target_rows`` messages.

    Reads only the ``seq`` column (one small aggregate).
    """
    row = messages.agg(
        F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("seq").alias("n")
    ).first()
    if row is None or row["n"] == 0 or row["lo"] is None:
        return 1
    width = row["hi"] - row["lo"] + 1
    chunks = max(1, -(-row["n"] // target_rows))
    return max(1, -(-width // chunks))


def _running_sum(rows: DataFrame, base: DataFrame, key: list[str], out: str) -> DataFrame:
    """Add ``out``: the running sum of ``_amount`` per ``key`` in ``seq`` order."""
    part = [*key, "_chunk"]
    upto = Window.partitionBy(*part).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("_within", combine(lambda part: F.sum(part).over(upto), F.col("_amount")))
    chunk_sums = base.groupBy(*part).agg(combine(F.sum, F.col("_amount")).alias("_chunk_sum"))
    earlier = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunk_sums.select(
        *part, combine(lambda part: F.coalesce(F.sum(part).over(earlier), F.lit(0)), F.col("_chunk_sum")).alias("_before")
    )
    joined = within.join(before, on=part, how="inner")
    return joined.withColumn(out, combine(lambda a, b: a + b, F.col("_within"), F.col("_before"))).drop("_within", "_before")


def running_sums(
    tx: DataFrame,
    chunk_span: int = 1 << 28,
    keep: Callable[[DataFrame], DataFrame] = cut_lineage,
) -> DataFrame:
    """Running totals as parts of an amount, with each message's grouping keys.

    Columns: seq, transaction_id, product_category, _year, _month, _day,
    _amount and the three ``*_total`` columns. Copies of a message (same
    ``seq``) count once. ``keep`` materialises the narrow rows that every
    grain reads: a reliable checkpoint by default; inside a streaming
    micro-batch, which Spark can recompute from its offsets, ``persist`` is
    enough.
    """
    day = utc_date(F.col("transaction_date"))
    narrow = tx.select(
        "seq",
        "transaction_id",
        "product_category",
        F.year(day).alias("_year"),
        F.month(day).alias("_month"),
        day.alias("_day"),
        parts(F.col("total_amount")).alias("_amount"),
        F.floor(F.col("seq") / F.lit(float(chunk_span))).cast("long").alias("_chunk"),
    ).distinct()
    base = keep(narrow)
    rows = base
    for out, key in GRAINS:
        rows = _running_sum(rows, base, key, out)
    return rows.drop("_chunk")


def running_totals(tx: DataFrame, chunk_span: int = 1 << 28) -> DataFrame:
    """Per message: its category's, UTC month's and UTC day's total so far.

    ``tx`` holds decoded transactions; copies of a message (same ``seq``) count
    once. Totals include the message itself and every earlier ``seq`` with the
    same key; repeated transaction ids count each time.
    """
    sums = running_sums(tx, chunk_span)
    return sums.select(
        "seq",
        "transaction_id",
        *[value(F.col(out)).alias(out) for out, _ in GRAINS],
    )
