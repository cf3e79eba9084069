"""Further streaming outputs: running totals per message, reconciled day totals,
day-and-category totals and the quarantine.

Running totals keep their state (the total so far of every category, month
and day, a bounded set of keys) in keyed tables versioned by micro-batch id:
micro-batch N reads the latest version before N+1 and writes version N+1, so
a replay rewrites the same rows. Reconciled totals keep the latest version of
every transaction id in the streaming state store and turn each new version
into signed day deltas, summed by a second streaming aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import utc_date
from ..functions.money import SUMMED_CENTS, combine, parts, value
from ..operators import decode as dec
from ..operators import running as run
from ..operators import totals as tot
from ..sources.keyed import KeyedTable, start_version
from .pipeline import CHECKPOINT_INTERVAL, _trigger, drop_copies

TOTAL = T.StructType([T.StructField("exact", SUMMED_CENTS), T.StructField("large", T.DoubleType())])
# Versions of each state or output table a running query keeps.
KEEP_VERSIONS = 2
# Micro-batches after which an output table's changes are merged into a whole version.
COMPACT_EVERY = 500

_STATE = {
    "category_total": (
        T.StructType([T.StructField("product_category", T.StringType()), T.StructField("total", TOTAL)]),
        ["product_category"],
    ),
    "month_total": (
        T.StructType(
            [
                T.StructField("_year", T.IntegerType()),
                T.StructField("_month", T.IntegerType()),
                T.StructField("total", TOTAL),
            ]
        ),
        ["_year", "_month"],
    ),
    "day_total": (
        T.StructType([T.StructField("_day", T.DateType()), T.StructField("total", TOTAL)]),
        ["_day"],
    ),
}


def _accepted(batch: DataFrame) -> DataFrame:
    return dec.decode_transactions(batch, on_error="quarantine", one_per_seq=False)


def write_running_totals(spark: SparkSession, folder: str, checkpoint: str):
    """``foreachBatch`` writer: each message's totals so far, appended per batch.

    The per-key totals so far live beside the query's checkpoint, so a new
    checkpoint starts counting from zero, as its stream starts from the
    earliest message.
    """
    state = {
        out: KeyedTable(spark, f"{checkpoint}/totals/{out}", s, k, keep_versions=KEEP_VERSIONS)
        for out, (s, k) in _STATE.items()
    }

    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        nothing = parts(F.lit(0.0))
        kept: list[DataFrame] = []

        def keep(df: DataFrame) -> DataFrame:
            kept.append(df.persist())
            return kept[-1]

        sums = run.running_sums(_accepted(batch), keep=keep).persist()
        kept.append(sums)
        try:
            if sums.isEmpty():
                return
            rows = sums
            for out, (_, key) in _STATE.items():
                before = state[out].base_for(version).withColumnRenamed("total", "_start")
                rows = rows.join(before, on=key, how="left").withColumn(
                    out, combine(lambda a, b: a + b, F.col(out), F.coalesce("_start", nothing))
                ).drop("_start")
            rows.select(
                "seq", "transaction_id", *[value(F.col(o)).alias(o) for o in _STATE]
            ).write.mode("overwrite").parquet(f"{folder}/rows/batch={batch_id}")
            for out, (_, key) in _STATE.items():
                base = state[out].base_for(version)
                added = sums.groupBy(*key).agg(combine(F.sum, F.col("_amount")).alias("_added"))
                new = (
                    base.join(added, on=key, how="full_outer")
                    .select(
                        *key,
                        combine(
                            lambda a, b: a + b, F.coalesce("total", nothing), F.coalesce("_added", nothing)
                        ).alias("total"),
                    )
                )
                state[out].write_version(new, version)
        finally:
            for df in kept:
                df.unpersist()

    return write


def start_running_totals_query(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: str | None = CHECKPOINT_INTERVAL,
    dedupe: bool = True,
) -> StreamingQuery:
    """Emit every arriving sale's category, month and day totals so far into ``folder/rows``."""
    spark = messages.sparkSession
    writer = drop_copies(messages, dedupe).writeStream.foreachBatch(
        write_running_totals(spark, folder, checkpoint)
    ).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


_DAY_SCHEMA = T.StructType(
    [T.StructField("transaction_date", T.DateType()), T.StructField("total", TOTAL)]
)
_DELTA_SCHEMA = "transaction_date date, exact decimal(30,2), large double"
# Groups that transaction ids are dealt to. A call of the state function costs about as much as
# hundreds of ids in it, and a group's state is written anew when one of its ids changes.
ID_GROUPS = 1 << 16


def _newest_version_deltas_fn():
    """The state function of one group of ids, built as a closure so it ships by value.

    Python workers then need only pandas, not this package on their path.
    """

    def deltas(key, frames, state):
        """Day-total changes caused by the newest versions of the group's ids.

        State holds each id's current seq, day and amount as JSON. A newer version
        takes the old amount off the old day and puts its own on the new day; every
        day a message names gets a zero row so that the day exists. Rows are read
        one Arrow batch at a time, so an id may have any number.
        """
        import json

        import pandas as pd

        known = json.loads(state.get[0]) if state.exists else {}
        newer, days = {}, set()
        for rows in frames:
            for sale in map(json.loads, rows["sale"]):
                name, sale = sale["id"], [sale["seq"], sale["day"], sale["cents"], sale["large"]]
                days.add(sale[1])
                current = newer.get(name) or known.get(name)
                if current is None or sale[0] > current[0]:
                    newer[name] = sale
        out = [(day, 0, 0.0) for day in days.difference(sale[1] for sale in newer.values())]
        for name, (_, day, cents, large) in newer.items():
            if name in known:
                _, old_day, old_cents, old_large = known[name]
                out.append((old_day, -old_cents, -old_large))
            out.append((day, cents, large))
        if newer:
            state.update((json.dumps({**known, **newer}, separators=(",", ":")),))
        yield pd.DataFrame(out, columns=["day", "cents", "large"])

    return deltas


def latest_version_deltas(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """A stream of signed per-day amount changes, one id's newest version at a time.

    The latest version of every id lives in the streaming state store, where
    ids share :data:`ID_GROUPS` entries, so state grows with ids but only the
    entries a micro-batch changes are written.
    """
    accepted = dec.decode_transactions(messages, on_error="quarantine", one_per_seq=False)
    amount = parts(F.col("total_amount"))
    sale = F.struct(
        F.col("transaction_id").alias("id"),
        "seq",
        F.unix_date(utc_date(F.col("transaction_date"))).alias("day"),
        (amount["exact"] * 100).cast("long").alias("cents"),
        amount["large"].alias("large"),
    )
    # One text column: each further column of a group costs more to hand to Python than its rows do.
    rows = accepted.select(
        F.pmod(F.xxhash64("transaction_id"), F.lit(ID_GROUPS)).alias("id_group"), F.to_json(sale).alias("sale"), "seq"
    )
    changes = drop_copies(rows, dedupe).drop("seq").groupBy("id_group").applyInPandasWithState(
        _newest_version_deltas_fn(),
        outputStructType="day int, cents long, large double",
        stateStructType="versions string",
        outputMode="append",
        timeoutConf="NoTimeout",
    )
    return changes.select(
        F.date_from_unix_date("day").alias("transaction_date"),
        (F.col("cents").cast("decimal(20,0)") / 100).cast(SUMMED_CENTS).alias("exact"),
        "large",
    )


def start_reconciled_totals_queries(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: str | None = CHECKPOINT_INTERVAL,
    dedupe: bool = True,
) -> list[StreamingQuery]:
    """Keep reconciled day totals in ``folder/days``.

    Two queries: state per id turns versions into signed day deltas (appended
    to ``folder/deltas``), and a streaming sum per day upserts the changed
    days. With ``trigger=None`` the first drains before the second starts.
    """
    spark = messages.sparkSession
    days = KeyedTable(spark, f"{folder}/days", _DAY_SCHEMA, ["transaction_date"], KEEP_VERSIONS, COMPACT_EVERY)
    days.create_if_missing()
    deltas = _trigger(
        latest_version_deltas(messages, dedupe)
        .writeStream.format("parquet")
        .option("path", f"{folder}/deltas")
        .option("checkpointLocation", f"{checkpoint}/deltas")
        .outputMode("append"),
        trigger,
    ).start()
    if trigger is None:
        deltas.awaitTermination()

    first = start_version(spark, f"{checkpoint}/days", [days])

    def write(changed: DataFrame, batch_id: int) -> None:
        if not changed.isEmpty():
            days.merge(changed, first + batch_id + 1)

    totals = (
        spark.readStream.schema(_DELTA_SCHEMA)
        .parquet(f"{folder}/deltas")
        .groupBy("transaction_date")
        .agg(combine(F.sum, F.struct("exact", "large")).alias("total"))
    )
    summed = _trigger(
        totals.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint}/days"),
        trigger,
    ).start()
    return [deltas, summed]


def reconciled_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The current reconciled day totals kept in ``folder``."""
    days = KeyedTable(spark, f"{folder}/days", _DAY_SCHEMA, ["transaction_date"])
    return days.read().select("transaction_date", value(F.col("total")).alias("total_sales"))


_DAY_CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_sales", T.DoubleType()),
    ]
)


def day_category_table(spark: SparkSession, folder: str) -> KeyedTable:
    key = ["transaction_date", "category"]
    return KeyedTable(spark, folder, _DAY_CATEGORY_SCHEMA, key, KEEP_VERSIONS, COMPACT_EVERY)


def start_day_category_query(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: str | None = CHECKPOINT_INTERVAL,
    dedupe: bool = True,
    stored: DataFrame | None = None,
) -> StreamingQuery:
    """Totals per UTC date and category, upserted by key into ``folder``.

    A table that does not exist yet starts with the rows of ``stored``.
    """
    spark = messages.sparkSession
    table = day_category_table(spark, folder)
    table.create_if_missing(stored)
    first = start_version(spark, checkpoint, [table])

    def write(changed: DataFrame, batch_id: int) -> None:
        if not changed.isEmpty():
            table.merge(changed, first + batch_id + 1)

    accepted = dec.decode_transactions(messages, on_error="quarantine", one_per_seq=False)
    sales = accepted.select("product_category", "transaction_date", "total_amount", "seq")
    writer = (
        tot.sales_by_day_category(drop_copies(sales, dedupe))
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def start_quarantine_query(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: str | None = CHECKPOINT_INTERVAL,
    dedupe: bool = True,
) -> StreamingQuery:
    """Append rejected messages with a reason to ``folder``, one part per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        dec.quarantine_messages(batch).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    writer = drop_copies(messages, dedupe).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
