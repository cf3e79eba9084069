"""How transactions change after they first arrive: versions, month closes, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..functions.money import combine, parts, value
from ..schema import VALUE_COLUMNS
from ..session import cut_lineage
from .decode import classify_messages, one_row_per_seq


def transaction_history(messages: DataFrame, chunk_span: int = 1 << 28) -> DataFrame:
    """Every version of each transaction with the time it was valid.

    An id's accepted messages are taken in ``seq`` order. One whose decoded
    columns equal those before it is a retry and adds no version; contents that
    return later are a new one. ``valid_to`` is null for the current version.

    Messages are compared within chunks of ``chunk_span`` in ``seq``, so that an
    id with very many of them is spread over tasks. One row per id and chunk
    then tells whether its first contents go on from the chunk before, how many
    versions came earlier, and when the next one starts.
    """
    accepted = classify_messages(messages, keep=("log_time",)).where("reason IS NULL")
    rows = one_row_per_seq(accepted.select("transaction_id", *VALUE_COLUMNS, "seq", "log_time"))
    chunk = ["transaction_id", "_chunk"]
    in_chunk = Window.partitionBy(*chunk).orderBy("seq")
    contents = F.struct(*VALUE_COLUMNS)
    starts = (
        rows.withColumn("_chunk", F.expr(f"seq div {chunk_span}"))
        .withColumn("_repeated", F.lag(contents).over(in_chunk).eqNullSafe(contents))
        .where("NOT _repeated")
        .withColumns({"_place": F.row_number().over(in_chunk), "_next": F.lead("log_time").over(in_chunk)})
    )
    ends = starts.groupBy(*chunk).agg(
        F.min_by(contents, "seq").alias("_first"),
        F.max_by(contents, "seq").alias("_last"),
        F.min_by(F.struct("log_time", "_next"), "seq").alias("_times"),
        F.count("*").alias("_starts"),
    )
    by_id = Window.partitionBy("transaction_id")
    earlier = by_id.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    later = by_id.orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.lag("_last").over(by_id.orderBy("_chunk")).eqNullSafe(F.col("_first")).cast("int")
    new_from = F.when(F.col("_goes_on") == 0, F.struct(F.col("_times.log_time").alias("at"))).when(
        F.col("_starts") > 1, F.struct(F.col("_times._next").alias("at"))
    )
    borders = ends.withColumn("_goes_on", goes_on).select(
        *chunk,
        "_goes_on",
        "_starts",
        F.coalesce(F.sum(F.col("_starts") - F.col("_goes_on")).over(earlier), F.lit(0)).alias("_before"),
        F.last(new_from, ignorenulls=True).over(later).alias("_after"),
    )
    return starts.join(borders, chunk).where("_place > _goes_on").select(
        "transaction_id",
        (F.col("_before") + F.col("_place") - F.col("_goes_on")).cast("int").alias("version"),
        *VALUE_COLUMNS,
        F.col("seq").alias("first_seq"),
        F.col("log_time").alias("valid_from"),
        F.when(F.col("_place") < F.col("_starts"), F.col("_next")).otherwise(F.col("_after.at")).alias("valid_to"),
    )


def month_close_changes(messages: DataFrame) -> DataFrame:
    """Each month's sales when it ended and now, with what changed them.

    A month closes at the start of the next one (UTC). ``closing_total`` counts
    every transaction by its last version that had arrived by then,
    ``late_sales`` those of which nothing had arrived, and ``corrections`` the
    rest of the difference to ``current_total``.
    """
    accepted = classify_messages(messages, keep=("log_time",)).where("reason IS NULL")
    rows = cut_lineage(
        one_row_per_seq(
            accepted.select(
                "seq",
                "transaction_id",
                "log_time",
                F.trunc(utc_date(F.col("transaction_date")), "month").alias("month"),
                parts(F.col("total_amount")).alias("amount"),
            )
        )
    )
    # Only months that some version of a transaction is dated in can change by it.
    touched = rows.select("transaction_id", F.col("month").alias("closed")).distinct()
    in_time = utc_date(F.col("log_time")) < F.add_months("closed", 1)
    version = F.struct("month", "amount")
    states = (
        touched.join(rows, "transaction_id")
        .groupBy("transaction_id", "closed")
        .agg(
            F.max_by(version, F.when(in_time, F.col("seq"))).alias("then"),
            F.max_by(version, "seq").alias("now"),
        )
    )

    def dated_here(state: str):
        return F.col(f"{state}.month") == F.col("closed")

    def total(counts, state: str):
        return combine(lambda part: F.sum(F.when(counts, part).otherwise(0)), F.col(f"{state}.amount"))

    months = (
        states.where(dated_here("then") | dated_here("now"))
        .groupBy("closed")
        .agg(
            total(dated_here("then"), "then").alias("closing"),
            total(dated_here("now") & F.col("then").isNull(), "now").alias("late"),
            total(dated_here("now"), "now").alias("current"),
        )
    )
    corrections = combine(lambda now, then, late: now - then - late, *map(F.col, ("current", "closing", "late")))
    return months.select(
        F.year("closed").alias("year"),
        F.month("closed").alias("month"),
        value(F.col("closing")).alias("closing_total"),
        value(F.col("late")).alias("late_sales"),
        value(corrections).alias("corrections"),
        value(F.col("current")).alias("current_total"),
    )


def customer_cohorts(latest: DataFrame) -> DataFrame:
    """Customers and their sales by month of the first sale and months since.

    ``latest`` holds each transaction once; those without a customer are left
    out. Sales are added up by customer and month first, so a customer with very
    many of them is a few rows afterwards.
    """
    monthly = (
        latest.where("customer_id IS NOT NULL")
        .groupBy("customer_id", F.trunc(utc_date(F.col("transaction_date")), "month").alias("month"))
        .agg(combine(F.sum, parts(F.col("total_amount"))).alias("amount"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count("*").alias("customers"), value(combine(F.sum, F.col("amount"))).alias("total_sales"))
    )
