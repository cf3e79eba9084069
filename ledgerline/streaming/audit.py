"""Compare the totals that a stopped job saved in its checkpoint with the tables it writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.totals import totals_drift

#: What the totals query keeps per key, in the order in which its state holds it.
STATE = "struct<first_day: date, first_seq: long, exact: decimal(38,2), empty: boolean, large: double>"

#: Table and key of each grain, and the columns that stay empty for it.
GRAINS = {
    "category": ("sales_by_category", ["category"]),
    "month": ("sales_by_month", ["year", "month"]),
    "day": ("sales_by_day", ["transaction_date"]),
}
KEY_TYPES = {"category": "string", "year": "int", "month": "int", "transaction_date": "date"}


def saved_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The totals in the checkpoint of a totals query: ``grain``, its key columns and ``total_sales``.

    The checkpoint is only read, so the job can be started again from it.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    number = operators.where("operatorName = 'stateStoreSave'").select("operatorId").first()[0]
    state = spark.read.format("statestore").option("operatorId", number).load(checkpoint)
    kept = state.select("key.*", F.col("value").cast(STATE).alias("kept"))
    grain = F.when(F.col("day").isNotNull(), "day").when(F.col("year").isNotNull(), "month").otherwise("category")
    exact, large = F.col("kept.exact").cast("double"), F.col("kept.large")
    return kept.select(
        grain.alias("grain"),
        "category",
        "year",
        "month",
        F.col("day").alias("transaction_date"),
        F.coalesce(exact + large, exact, large).alias("total_sales"),
    )


def unwritten_totals(saved: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Saved totals that the tables lack or hold with a value at least half a cent off.

    ``saved`` is what :func:`saved_totals` returns, ``tables`` the three totals
    tables by name. Returns ``grain``, the key columns, ``saved_total`` and
    ``stored_total`` (null if there is none).
    """
    found = None
    for grain, (name, key) in GRAINS.items():
        drift = totals_drift(tables[name], saved.where(F.col("grain") == grain), key)
        columns = [(F.col(c) if c in key else F.lit(None).cast(kind)).alias(c) for c, kind in KEY_TYPES.items()]
        part = drift.where("computed_total IS NOT NULL").select(
            F.lit(grain).alias("grain"), *columns, F.col("computed_total").alias("saved_total"), "stored_total"
        )
        found = part if found is None else found.unionByName(part)
    return found
