"""Keep sales totals up to date from new messages only.

Every run stores what its own messages add to each total, and a bitmap of
their offsets, in one write. Totals are the sums over all runs. A message is
new if no run has its bit, so it does not matter in which order the topic is
read, where a run stops, or whether it is repeated after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.money import combine, parts, value
from ..sources.runs import read_runs, write_run
from .decode import decode_transactions, one_row_per_seq

KEY = ["transaction_date", "category"]
#: One row per changed total, and one with its bitmap per stretch of offsets read.
RUN_SCHEMA = """
    transaction_date date, category string, sales long, amount struct<exact: decimal(30,2), large: double>,
    kafka_partition int, stretch long, offsets binary
"""


def _is_set(bitmap: Column, position: Column) -> Column:
    """Whether the bit at ``position`` (from 0) of a bitmap is set; null without a bitmap."""
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), (position % 8).cast("int")) == 1


def unread(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """The messages whose offset no run has read."""
    read = runs.where("offsets IS NOT NULL").groupBy("kafka_partition", "stretch")
    read = read.agg(F.bitmap_or_agg("offsets").alias("offsets"))
    placed = messages.withColumn("stretch", F.bitmap_bucket_number("kafka_offset"))
    known = F.coalesce(_is_set(F.col("offsets"), F.bitmap_bit_position("kafka_offset")), F.lit(False))
    return placed.join(read, ["kafka_partition", "stretch"], "left").where(~known).select(messages.columns)


def refresh_totals(messages: DataFrame, folder: str) -> DataFrame:
    """Add the messages that no earlier run has read to the day-and-category totals in ``folder``.

    Only those messages are decoded. Returns the changed totals:
    ``transaction_date, category, new_sales, previous_total`` (null for a new
    key) and ``total_sales``. Copies of a message count once, and rejected
    messages are read but add nothing.
    """
    spark = messages.sparkSession
    before = read_runs(spark, folder, RUN_SCHEMA)
    new = unread(messages, before)
    accepted = decode_transactions(new, on_error="quarantine", one_per_seq=False)
    sales = one_row_per_seq(accepted.select("seq", "product_category", "transaction_date", "total_amount"))
    added = (
        sales.groupBy(utc_date(F.col("transaction_date")).alias("transaction_date"), F.col("product_category").alias("category"))
        .agg(F.count("*").alias("sales"), combine(F.sum, parts(F.col("total_amount"))).alias("amount"))
    )
    offsets = new.groupBy("kafka_partition", F.bitmap_bucket_number("kafka_offset").alias("stretch")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("kafka_offset")).alias("offsets")
    )
    written = write_run(added.unionByName(offsets, allowMissingColumns=True), folder)
    changed = written.where("sales IS NOT NULL").select(*KEY, F.col("sales").alias("new_sales"), "amount")
    earlier = stored_amounts(before).withColumnRenamed("amount", "previous")
    total = combine(lambda new, old: new + F.coalesce(old, F.lit(0)), F.col("amount"), F.col("previous"))
    return changed.join(earlier, KEY, "left").select(
        *KEY, "new_sales", value(F.col("previous")).alias("previous_total"), value(total).alias("total_sales")
    )


def stored_amounts(runs: DataFrame) -> DataFrame:
    """The totals that some runs add up to, as parts of an amount."""
    return runs.where("sales IS NOT NULL").groupBy(*KEY).agg(combine(F.sum, F.col("amount")).alias("amount"))


def stored_totals(spark, folder: str) -> DataFrame:
    """The totals in ``folder``: ``transaction_date, category, total_sales``."""
    amounts = stored_amounts(read_runs(spark, folder, RUN_SCHEMA))
    return amounts.select(*KEY, value(F.col("amount")).alias("total_sales"))
