"""Sales totals by category, month, day, and day and category.

Every operator takes a DataFrame of decoded transactions (one row per message,
with ``seq``). Fed with all accepted messages it gives the stream's running
totals at their end; fed with the latest version per id it gives reconciled
totals that count each transaction once.

Amounts are taken to the cent and summed exactly, so totals are the same for
any partitioning. Grouping plans as a partial (map-side) aggregation, one
small shuffle, and a final aggregation: a hot category costs no more than a
cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.money import combine, parts, sum_money, value


def _ts():
    return F.col("transaction_date")


def category_sales(tx: DataFrame) -> DataFrame:
    """Per transaction: its category, UTC sale date, amount and arrival order."""
    return tx.select(
        F.col("product_category").alias("category"),
        utc_date(_ts()).alias("transaction_date"),
        "total_amount",
        "seq",
    )


def month_sales(tx: DataFrame) -> DataFrame:
    """Per transaction: the UTC calendar year and month (1-12) of the sale, and its amount."""
    day = utc_date(_ts())
    return tx.select(
        F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month"), "total_amount"
    )


def day_sales(tx: DataFrame) -> DataFrame:
    """Per transaction: the UTC calendar date of the sale and its amount."""
    return tx.select(utc_date(_ts()).alias("transaction_date"), "total_amount")


def sales_by_category(tx: DataFrame) -> DataFrame:
    """All-time total per exact category string.

    ``transaction_date`` is the UTC date of the category's lowest-``seq``
    transaction (the first to arrive), as a running reducer that only adds
    amounts leaves it, not the earliest sale date.
    """
    return category_sales(tx).groupBy("category").agg(
        F.min_by("transaction_date", "seq").alias("transaction_date"),
        sum_money(F.col("total_amount")).alias("total_sales"),
    ).select("transaction_date", "category", "total_sales")


def sales_by_month(tx: DataFrame) -> DataFrame:
    """Total per UTC calendar year and month of the sale."""
    return month_sales(tx).groupBy("year", "month").agg(
        sum_money(F.col("total_amount")).alias("total_sales")
    )


def sales_by_day(tx: DataFrame) -> DataFrame:
    """Total per UTC calendar date of the sale; dates without sales have no row."""
    return day_sales(tx).groupBy("transaction_date").agg(
        sum_money(F.col("total_amount")).alias("total_sales")
    )


def sales_by_day_category(tx: DataFrame) -> DataFrame:
    """Total per UTC sale date and exact category string."""
    return category_sales(tx).groupBy("transaction_date", "category").agg(
        sum_money(F.col("total_amount")).alias("total_sales")
    )


def totals_by_grain(tx: DataFrame) -> DataFrame:
    """Category, month and day totals in one long table, tagged by ``grain``.

    Columns: grain, transaction_date, category, year, month, total_sales;
    columns a grain does not use are null. The three groupings share one scan
    and one shuffle (grouping sets).
    """
    day = utc_date(_ts())
    keyed = tx.select(
        F.col("product_category").alias("category"),
        day.alias("day"),
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        "seq",
        "total_amount",
        # min_by needs its own copy of the date: grouping sets null out keys.
        day.alias("first_day_value"),
    )
    grouped = keyed.groupingSets(
        [["category"], ["year", "month"], ["day"]], "category", "year", "month", "day"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.min_by("first_day_value", "seq").alias("_first_day"),
        sum_money(F.col("total_amount")).alias("total_sales"),
    )
    # grouping_id bits follow the column order category, year, month, day.
    grain = (
        F.when(F.col("_gid") == 0b0111, F.lit("category"))
        .when(F.col("_gid") == 0b1001, F.lit("month"))
        .otherwise(F.lit("day"))
    )
    return grouped.select(
        grain.alias("grain"),
        F.when(F.col("_gid") == 0b0111, F.col("_first_day"))
        .otherwise(F.col("day"))
        .alias("transaction_date"),
        "category",
        "year",
        "month",
        "total_sales",
    )


def grain_totals_check(all_messages: DataFrame, latest: DataFrame) -> DataFrame:
    """Row count and grand total of every grain, over all messages and latest versions.

    Within a basis the four grand totals must agree; a disagreement means a
    grouping dropped or duplicated sales. Each basis is one grouping-sets
    aggregation (one scan, one shuffle) followed by a tiny one.
    """
    grains = {0b0111: "category", 0b1001: "month", 0b1110: "day", 0b0110: "day_category"}
    checks = []
    for basis, tx in (("all_messages", all_messages), ("latest_per_id", latest)):
        day = utc_date(_ts())
        keyed = tx.select(
            F.col("product_category").alias("category"),
            F.year(day).cast("int").alias("year"),
            F.month(day).cast("int").alias("month"),
            day.alias("day"),
            parts(F.col("total_amount")).alias("amount"),
        )
        groups = keyed.groupingSets(
            [["category"], ["year", "month"], ["day"], ["day", "category"]],
            "category",
            "year",
            "month",
            "day",
        ).agg(F.grouping_id().alias("_gid"), combine(F.sum, F.col("amount")).alias("_total"))
        grain = F.lit(None).cast("string")
        for gid, name in grains.items():
            grain = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(grain)
        checks.append(
            groups.groupBy(grain.alias("grain")).agg(
                F.count(F.lit(1)).alias("groups"),
                value(combine(F.sum, F.col("_total"))).alias("grand_total"),
            ).select(F.lit(basis).alias("basis"), "grain", "groups", "grand_total")
        )
    return checks[0].unionByName(checks[1])


def rebuild_totals_from_table(transactions: DataFrame) -> DataFrame:
    """Day, month and category totals from a transactions table (one row per id).

    The table has no arrival order, so category rows carry a null date.
    """
    day = utc_date(_ts())
    keyed = transactions.select(
        F.col("product_category").alias("category"),
        day.alias("day"),
        F.year(day).cast("int").alias("year"),
        F.month(day).cast("int").alias("month"),
        "total_amount",
    )
    grouped = keyed.groupingSets(
        [["category"], ["year", "month"], ["day"]], "category", "year", "month", "day"
    ).agg(F.grouping_id().alias("_gid"), sum_money(F.col("total_amount")).alias("total_sales"))
    return grouped.select(
        F.when(F.col("_gid") == 0b0111, F.lit("category"))
        .when(F.col("_gid") == 0b1001, F.lit("month"))
        .otherwise(F.lit("day"))
        .alias("grain"),
        F.col("day").alias("transaction_date"),
        "year",
        "month",
        "category",
        "total_sales",
    )


def totals_drift(stored: DataFrame, computed: DataFrame, key: list[str]) -> DataFrame:
    """Keys whose stored total differs from the computed one by half a cent or more.

    Also keys present on one side only; the missing side's total is null.
    """
    s = stored.select(*key, F.col("total_sales").alias("stored_total"))
    c = computed.select(*key, F.col("total_sales").alias("computed_total"))
    joined = s.join(c, on=key, how="full_outer")

    def apart(a, b):
        # As decimals: the difference of doubles such as 1000.005 and 1000 falls short of half a cent.
        a_exact, b_exact = a.try_cast("decimal(30,6)"), b.try_cast("decimal(30,6)")
        return F.coalesce(F.abs(a_exact - b_exact) >= F.lit("0.005").cast("decimal(4,3)"), a != b)

    differs = (
        F.col("stored_total").isNull()
        | F.col("computed_total").isNull()
        | apart(F.col("stored_total"), F.col("computed_total"))
    )
    return joined.filter(differs).select(*key, "stored_total", "computed_total")
