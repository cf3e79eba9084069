"""The sales job as Structured Streaming queries.

One decoded message stream feeds:

* the *records* query: per micro-batch it quarantines rejects and upserts the
  newest version of each id into the transactions table and the search index;
* the *totals* query: one grouping-sets aggregation over category, month and
  day with unbounded state and no watermark on sale dates, whose changed
  keys are upserted into the three totals tables.

Every sink is keyed by the micro-batch id, so a replayed micro-batch
rewrites exactly what it wrote before. Offsets and aggregation state live in
each query's checkpoint folder, so a stopped job resumes where it left off.

Copies of a message (rows with the same ``seq``, as in a topic dump exported
twice) are removed by remembering every ``seq``, so files may arrive in any
order. That state grows with the messages; the RocksDB state store keeps it on
disk. A Kafka topic read by offsets has no copies and runs with
``dedupe=False``. Nothing carries a watermark: a sale of any age updates its
totals.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import decode as dec
from ..operators import documents as doc
from ..operators import latest as lat
from ..operators import totals as tot
from ..schema import (
    CATEGORY_TOTALS_KEY,
    CATEGORY_TOTALS_SCHEMA,
    COLUMNS,
    DAY_TOTALS_KEY,
    DAY_TOTALS_SCHEMA,
    MESSAGE_SCHEMA,
    MONTH_TOTALS_KEY,
    MONTH_TOTALS_SCHEMA,
    STORED_INDEX_SCHEMA,
    TRANSACTION_SCHEMA,
    TRANSACTIONS_KEY,
)
from ..operators.upsert import merge_by_key
from ..sources.keyed import COMPRESSION, KeyedTable, start_version
from ..sources.search import reindex_mapping

# Interval between micro-batches (and checkpoints) of the running job.
CHECKPOINT_INTERVAL = "5 seconds"


def read_message_files(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of message dump files (Parquet with the message schema).

    Parts may land in any order. ``max_files_per_trigger`` bounds the size of a
    micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_kafka_messages(
    spark: SparkSession, bootstrap_servers: str, topic: str = "sales_topic", **options: str
) -> DataFrame:
    """The sales topic from its earliest offset, as message rows.

    Needs the Kafka source on the classpath. ``seq`` is
    ``offset * 65536 + partition``, which keeps every partition's order (all
    versions of one id share a partition). Start queries on this stream with
    ``dedupe=False``: offsets are read once, so there are no copies to remember.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        (F.col("offset") * 65536 + F.col("partition")).alias("seq"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("log_time"),
    )


def drop_copies(messages: DataFrame, enabled: bool = True) -> DataFrame:
    """Remove repeated deliveries of a message (same ``seq``) from a stream.

    State holds every ``seq`` seen, so a message that arrives late is kept and a
    late copy is not. Call it on few columns: the rows are shuffled by ``seq``.
    A Kafka topic read by offsets never repeats a message; pass
    ``enabled=False`` there.
    """
    return messages.dropDuplicates(["seq"]) if enabled else messages


#: Further attempts at a database write that failed, and seconds before the first of them.
WRITE_RETRIES = 5
RETRY_DELAY = 1.0

TABLES = {
    "transactions": (TRANSACTION_SCHEMA, TRANSACTIONS_KEY),
    "sales_by_category": (CATEGORY_TOTALS_SCHEMA, CATEGORY_TOTALS_KEY),
    "sales_by_month": (MONTH_TOTALS_SCHEMA, MONTH_TOTALS_KEY),
    "sales_by_day": (DAY_TOTALS_SCHEMA, DAY_TOTALS_KEY),
}
INDEX, REINDEXED = "transactions_index", "transactions_reformat"


def with_retries(write: Callable[[], None], retries: int = WRITE_RETRIES, delay: float = RETRY_DELAY) -> None:
    """Call ``write``, again after a failure up to ``retries`` times, waiting longer each time."""
    for attempt in range(retries + 1):
        try:
            return write()
        except Exception:
            if attempt == retries:
                raise
            time.sleep(delay * 2**attempt)


@dataclass
class Targets:
    """Where the job keeps its outputs.

    Tables and the search index are keyed tables in ``folder``, unless a
    ``database`` (``create``, ``upsert`` and ``delete``, see :class:`..sources.jdbc.Database`)
    or a ``search`` engine (``declare``, ``write`` and ``read``, see
    :class:`..sources.search.SearchEngine`) takes them. Database writes are
    keyed, so a failed one is simply repeated.
    """

    spark: SparkSession
    folder: str
    database: object = None
    search: object = None
    # Whole versions of each table kept by a running job; what it wrote before them is removed.
    keep_versions: int | None = 2
    # Micro-batches after which a table's changes are merged into a whole version.
    compact_every: int | None = 500
    retry_delay: float = RETRY_DELAY

    def __post_init__(self) -> None:
        self._tables: dict[str, KeyedTable] = {}

    def table(self, name: str) -> KeyedTable:
        """The folder table ``name``. ``streamed_categories`` holds this job's own category totals."""
        if name not in self._tables:
            schema, key = {
                **TABLES,
                "streamed_categories": (CATEGORY_TOTALS_SCHEMA, ["category"]),
                INDEX: (STORED_INDEX_SCHEMA, ["doc_id"]),
            }[name]
            counter = "doc_version" if name == INDEX else None
            self._tables[name] = KeyedTable(
                self.spark, f"{self.folder}/{name}", schema, key, self.keep_versions, self.compact_every, counter
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """The rows of folder table ``name`` as they stand.

        A late message can change the date of a category's first sale, which is
        part of the stored key. The job's own totals are therefore kept by
        category alone and replace stored rows of their date and category here.
        """
        rows = self.table(name).read()
        if name == "sales_by_category":
            return merge_by_key(rows, self.table("streamed_categories").read(), CATEGORY_TOTALS_KEY)
        return rows

    @property
    def quarantine(self) -> str:
        return f"{self.folder}/quarantine"

    @property
    def reindexed(self) -> str:
        return f"{self.folder}/{REINDEXED}"

    def create(self, stored: dict[str, DataFrame] | None = None) -> None:
        """Create every table that does not exist yet, before any write."""
        stored = stored or {}
        for name, (schema, key) in TABLES.items():
            if self.database:
                with_retries(lambda: self.database.create(name, schema, key), delay=self.retry_delay)
            else:
                self.table(name).create_if_missing(stored.get(name))
        if not self.search:
            self.table(INDEX).create_if_missing(stored.get(INDEX))

    def upsert(self, name: str, batch: DataFrame, version: int) -> None:
        """Replace or insert ``batch``'s keys in table ``name`` as write ``version``."""
        if self.database:
            key = TABLES[name][1]
            if name == "sales_by_category":
                moved = self.moved_categories(batch, version)
                if not moved.isEmpty():
                    with_retries(lambda: self.database.delete(name, moved, key), delay=self.retry_delay)
            with_retries(lambda: self.database.upsert(name, batch, key), delay=self.retry_delay)
        if name == "sales_by_category":
            self.table("streamed_categories").merge(batch, version)
        elif not self.database:
            self.table(name).merge(batch, version)

    def moved_categories(self, batch: DataFrame, version: int) -> DataFrame:
        """Keys under which this job stored categories that ``batch`` puts under another date.

        What it stored is known from ``streamed_categories`` as of the write before
        ``version``, so a replayed write finds the same keys.
        """
        now = batch.select("category", F.col("transaction_date").alias("_date"))
        before = self.table("streamed_categories").base_for(version)
        return before.join(now, "category").where("transaction_date != _date").select(*CATEGORY_TOTALS_KEY)

    def index_documents(self, docs: DataFrame, version: int) -> None:
        """Put ``(id, doc)`` documents into the index, replacing those of the same id."""
        docs = docs.withColumnRenamed("id", "doc_id")
        if self.search:
            self.search.write(docs, INDEX)
        else:
            self.table(INDEX).merge(docs.withColumn("doc_version", F.lit(1).cast("long")), version)

    def reindex(self) -> None:
        """Copy the live index into one whose dates are UTC text.

        Documents without a date in epoch milliseconds are listed under
        ``rejected`` in the folder of the copy.
        """
        live = self.search.read(INDEX) if self.search else self.table(INDEX).read()
        documents = doc.reindexed_or_rejected(live).persist()
        try:
            copied, rejected = doc.split_reindexed(documents)
            if self.search:
                self.search.declare(REINDEXED, reindex_mapping())
                self.search.write(copied, REINDEXED)
            else:
                mapping = self.spark.createDataFrame([(json.dumps(reindex_mapping()),)], "mapping string")
                mapping.write.mode("overwrite").json(f"{self.reindexed}/mapping")
                copied.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{self.reindexed}/index")
            rejected.write.mode("overwrite").parquet(f"{self.reindexed}/rejected")
        finally:
            documents.unpersist()


def _run_together(*writes) -> None:
    """Run independent writes as concurrent Spark jobs and wait for all of them."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()


def newest_records(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Classified messages: of each accepted id the newest version, and every reject.

    A message that arrives after a newer one of its id changes nothing: state
    holds the newest version of each id, and each reject once. With
    ``dedupe=False`` nothing is remembered, as on a Kafka topic, where all
    versions of an id come in order.
    """
    classified = dec.classify_messages(messages)
    if not dedupe:
        return classified
    rejected = F.col("reason").isNotNull()
    raw = [F.when(rejected, F.col(c)).alias(c) for c in ("msg_key", "msg_value")]
    newest = classified.groupBy(
        F.when(~rejected, F.col("transaction_id")).alias("_id"), F.when(rejected, F.col("seq")).alias("_reject")
    ).agg(F.max_by(F.struct("seq", *raw, "reason", *COLUMNS), "seq").alias("newest"))
    return newest.select("newest.*")


def write_records(targets: Targets, start: int = 0, on_error: str = "quarantine"):
    """``foreachBatch`` writer of :func:`newest_records`; batch N writes version start + N + 1.

    ``on_error="fail"`` stops the query at a micro-batch with a rejected
    message instead of quarantining it.
    """

    def write(classified: DataFrame, batch_id: int) -> None:
        classified = classified.persist()
        try:
            if on_error == "fail":
                dec.fail_on_reject(classified).select("seq").write.format("noop").mode("overwrite").save()
            rejected = classified.filter(F.col("reason").isNotNull())
            dec.one_row_per_seq(rejected.select("seq", "msg_key", "msg_value", "reason")).write.mode(
                "overwrite"
            ).parquet(f"{targets.quarantine}/start={start}/batch={batch_id}")
            accepted = classified.filter(F.col("reason").isNull()).select(*COLUMNS, "seq")
            latest = lat.latest_transactions(accepted).persist()
            try:
                if latest.isEmpty():
                    return
                version = start + batch_id + 1
                _run_together(
                    lambda: targets.upsert("transactions", latest.select(*COLUMNS), version),
                    lambda: targets.index_documents(doc.encode_documents(latest), version),
                )
            finally:
                latest.unpersist()
        finally:
            classified.unpersist()

    return write


def write_totals(targets: Targets, start: int = 0):
    """``foreachBatch`` writer of the totals query: absolute totals of changed keys."""

    def write(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            if changed.isEmpty():
                return
            version = start + batch_id + 1
            parts = {
                "sales_by_category": changed.filter(F.col("grain") == "category").select(
                    "transaction_date", "category", "total_sales"
                ),
                "sales_by_month": changed.filter(F.col("grain") == "month").select(
                    "year", "month", "total_sales"
                ),
                "sales_by_day": changed.filter(F.col("grain") == "day").select(
                    "transaction_date", "total_sales"
                ),
            }
            _run_together(
                *[
                    (lambda name=name, rows=rows: targets.upsert(name, rows, version))
                    for name, rows in parts.items()
                ]
            )
        finally:
            changed.unpersist()

    return write


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_records_query(
    messages: DataFrame,
    targets: Targets,
    checkpoint: str,
    trigger: str | None = CHECKPOINT_INTERVAL,
    dedupe: bool = True,
    on_error: str = "quarantine",
) -> StreamingQuery:
    """Quarantine, transactions table and search index. ``trigger=None`` drains and stops."""
    start = start_version(
        messages.sparkSession,
        checkpoint,
        [targets.table("transactions"), targets.table("transactions_index")],
    )
    writer = (
        newest_records(messages, dedupe)
        .writeStream.outputMode("update")
        .foreachBatch(write_records(targets, start, on_error))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def changed_totals(messages: DataFrame, dedupe: bool = True, on_error: str = "quarantine") -> DataFrame:
    """Streaming totals by grain; in update mode each batch emits its changed keys."""
    accepted = dec.decode_transactions(messages, on_error=on_error, one_per_seq=False)
    sales = accepted.select("product_category", "transaction_date", "total_amount", "seq")
    return tot.totals_by_grain(drop_copies(sales, dedupe))


def start_totals_query(
    messages: DataFrame,
    targets: Targets,
    checkpoint: str,
    trigger: str | None = CHECKPOINT_INTERVAL,
    dedupe: bool = True,
    on_error: str = "quarantine",
) -> StreamingQuery:
    """Category, month and day totals upserted by key. ``trigger=None`` drains and stops."""
    start = start_version(
        messages.sparkSession,
        checkpoint,
        [targets.table(n) for n in ("streamed_categories", "sales_by_month", "sales_by_day")],
    )
    writer = (
        changed_totals(messages, dedupe, on_error)
        .writeStream.outputMode("update")
        .foreachBatch(write_totals(targets, start))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, trigger).start()


def show_row(row) -> None:
    """Print one row of text on the executor that holds it."""
    print(row[0], flush=True)


def start_console_query(
    messages: DataFrame,
    checkpoint: str,
    trigger: str | None = CHECKPOINT_INTERVAL,
    dedupe: bool = True,
    show: Callable = show_row,
) -> StreamingQuery:
    """Print every decoded transaction once as it arrives, as JSON in the executors' output."""
    decoded = dec.decode_transactions(messages, on_error="quarantine", one_per_seq=False)
    lines = drop_copies(decoded, dedupe).select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    return _trigger(lines.writeStream.foreach(show).option("checkpointLocation", checkpoint), trigger).start()


def start_sales_job(
    spark: SparkSession,
    messages: DataFrame,
    targets: Targets | str,
    checkpoint_folder: str,
    stored: dict[str, DataFrame] | None = None,
    trigger: str | None = CHECKPOINT_INTERVAL,
    dedupe: bool = True,
    console: bool = False,
    on_error: str = "quarantine",
) -> list[StreamingQuery]:
    """Run the whole sales job: create targets, reindex, start both queries.

    ``targets`` is a folder, or :class:`Targets` that name a database and a search
    engine. ``stored`` maps target names to the tables an earlier run left
    behind; they seed folder targets the first time. Every start copies the live
    index, with what earlier runs wrote, into the one with readable dates.
    ``trigger=None`` processes what is available and stops (a backfill or a
    test); otherwise micro-batches run every ``trigger`` and checkpoints are
    taken at the same pace. ``dedupe`` removes copies of a message (see
    :func:`drop_copies`); ``console`` also prints every decoded transaction;
    ``on_error="fail"`` stops the job at the first micro-batch with a rejected
    message instead of quarantining.
    """
    if isinstance(targets, str):
        targets = Targets(spark, targets)
    targets.create(stored)
    targets.reindex()
    queries = [
        start_records_query(
            messages, targets, f"{checkpoint_folder}/records", trigger, dedupe, on_error
        ),
        start_totals_query(
            messages, targets, f"{checkpoint_folder}/totals", trigger, dedupe, on_error
        ),
    ]
    if console:
        queries.append(start_console_query(messages, f"{checkpoint_folder}/console", trigger, dedupe))
    return queries
