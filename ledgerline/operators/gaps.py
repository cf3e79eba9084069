"""Find stretches of the topic that a dump lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Offsets that one task puts in order at a time.
BLOCK = 1 << 20


def lost_segments(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each longest run of missing offsets between two present ones of a partition.

    Neighbours are compared within blocks of ``block`` offsets, so a partition
    of any length is spread over many tasks; between blocks, only the first and
    last message of each are compared. Returns ``kafka_partition, first_offset,
    last_offset, missing, time_before, time_after``, the times being the
    ``log_time`` of the present neighbours. Repeated rows change nothing.
    """
    present = messages.groupBy("kafka_partition", F.col("kafka_offset").alias("offset")).agg(
        F.min("log_time").alias("time")
    )
    present = present.withColumn("block", F.floor(F.col("offset") / block))
    message = F.struct("offset", "time")
    inside = W.partitionBy("kafka_partition", "block").orderBy("offset")
    within = present.select("kafka_partition", message.alias("before"), F.lead(message).over(inside).alias("after"))
    blocks = present.groupBy("kafka_partition", "block").agg(F.min(message).alias("first"), F.max(message).alias("last"))
    following = F.lead("first").over(W.partitionBy("kafka_partition").orderBy("block"))
    across = blocks.select("kafka_partition", F.col("last").alias("before"), following.alias("after"))
    missing = F.col("after.offset") - F.col("before.offset") - 1
    return (
        within.unionByName(across)
        .where(missing > 0)
        .select(
            "kafka_partition",
            (F.col("before.offset") + 1).alias("first_offset"),
            (F.col("after.offset") - 1).alias("last_offset"),
            missing.alias("missing"),
            F.col("before.time").alias("time_before"),
            F.col("after.time").alias("time_after"),
        )
    )
