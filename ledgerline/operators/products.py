"""Monthly sales per product, for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.money import sum_money


def monthly_product_report(latest: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each month's sales per product, its place in its category and the month before.

    ``latest`` holds each transaction once. Names, categories and brands are
    the catalogue's; products it lacks stay in, without them and without a rank.
    Equal totals share a rank. Sales are added up before anything is joined.
    """
    month = F.trunc(utc_date(F.col("transaction_date")), "month").alias("month")
    sales = latest.groupBy("product_id", month).agg(
        F.count("*").alias("sales"),
        F.count_if(F.col("total_amount") < 0).alias("refunds"),
        sum_money(F.col("total_amount")).alias("total_sales"),
    )
    earlier = W.partitionBy("product_id").orderBy("month")
    month_before = F.lag("month").over(earlier) == F.add_months("month", -1)
    sales = sales.withColumn("previous_total", F.when(month_before, F.lag("total_sales").over(earlier)))
    details = catalogue.select(
        "product_id", "product_name", F.col("product_category").alias("category"), F.col("product_brand").alias("brand")
    )
    place = F.rank().over(W.partitionBy("month", "category").orderBy(F.desc("total_sales")))
    return sales.join(details, "product_id", "left").select(
        "month",
        "product_id",
        "product_name",
        "category",
        "brand",
        "sales",
        "refunds",
        "total_sales",
        F.when(F.col("category").isNotNull(), place).alias("category_rank"),
        "previous_total",
    )
