"""Look up what a category's running total was at given moments."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.money import combine, parts, value
from ..session import cut_lineage

#: Sales and requests that one task puts in order at a time, about.
STRETCH_ROWS = 1 << 20


def category_totals_as_of(sales: DataFrame, requests: DataFrame, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Sales and their total per request, up to its moment.

    ``sales`` has one row per message: ``product_category, total_amount,
    log_time``. ``requests`` has ``request_id, category`` and ``moment``; each row
    gives one row, with ``sales`` and ``total_sales`` over messages of exactly
    that category that had arrived by then, the moment included.

    Sales of one instant are added up and equal questions asked once. Both are
    then put in order together, in stretches of time of about equal size; what
    came before a stretch is added from the totals of the earlier ones.
    """
    arrived = sales.groupBy(F.col("product_category").alias("category"), F.col("log_time").alias("moment")).agg(
        F.count("*").alias("sales"), combine(F.sum, parts(F.col("total_amount"))).alias("amount")
    )
    asked = requests.where("category IS NOT NULL AND moment IS NOT NULL").select("category", "moment").distinct()
    nothing = parts(F.lit(0.0))
    events = cut_lineage(
        arrived.withColumn("asked", F.lit(False)).unionByName(
            asked.select("*", F.lit(0).cast("long").alias("sales"), nothing.alias("amount"), F.lit(True).alias("asked"))
        )
    )
    stretches = math.ceil(events.count() / stretch_rows)
    cuts = events.agg(F.percentile_approx(F.unix_micros("moment"), [i / stretches for i in range(1, stretches)])).first()[0] if stretches > 1 else []
    bounds = F.array(*(F.lit(cut) for cut in sorted(set(cuts)))).cast("array<long>")
    placed = events.withColumn("stretch", F.size(F.filter(bounds, lambda cut: cut < F.unix_micros("moment"))))

    inside = W.partitionBy("category", "stretch").orderBy("moment").rangeBetween(W.unboundedPreceding, W.currentRow)
    earlier = W.partitionBy("category").orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)
    whole = placed.groupBy("category", "stretch").agg(
        F.sum("sales").alias("sales"), combine(F.sum, F.col("amount")).alias("amount")
    )
    before = whole.select(
        "category",
        "stretch",
        F.coalesce(F.sum("sales").over(earlier), F.lit(0)).alias("sales_before"),
        combine(lambda part: F.coalesce(F.sum(part).over(earlier), F.lit(0)), F.col("amount")).alias("amount_before"),
    )
    so_far = placed.select(
        "category",
        "stretch",
        "moment",
        "asked",
        F.sum("sales").over(inside).alias("sales"),
        combine(lambda part: F.sum(part).over(inside), F.col("amount")).alias("amount"),
    ).where("asked")
    answers = so_far.join(before, ["category", "stretch"]).select(
        "category",
        "moment",
        (F.col("sales") + F.col("sales_before")).alias("sales"),
        value(combine(lambda a, b: a + b, F.col("amount"), F.col("amount_before"))).alias("total_sales"),
    )
    return requests.join(answers, ["category", "moment"], "left").select(
        "request_id",
        "category",
        "moment",
        F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("total_sales", F.lit(0.0)).alias("total_sales"),
    )
