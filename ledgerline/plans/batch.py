"""Batch jobs over a tables folder.

Each function takes a session and the folder that holds the input tables
(``sale_messages``, ``stored_transactions``, ``search_docs`` and the stored
totals) and returns a DataFrame. Jobs that must leave output behind write it
under the session's shared folder (``spark.checkpoint.dir``) and return what
they wrote.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode as dec
from ..operators import documents as doc
from ..operators import generate as gen
from ..operators import history, payload_fields, products, reindex
from ..operators import latest as lat
from ..operators import lateness
from ..operators import publish as pub
from ..operators import running as run
from ..operators import totals as tot
from ..operators import upsert as ups
from ..schema import (
    CATEGORY_TOTALS_KEY,
    CATEGORY_TOTALS_SCHEMA,
    COLUMNS,
    DAY_TOTALS_KEY,
    DAY_TOTALS_SCHEMA,
    INDEX_SCHEMA,
    MONTH_TOTALS_KEY,
    MONTH_TOTALS_SCHEMA,
    TRANSACTION_SCHEMA,
    TRANSACTIONS_KEY,
    VALUE_COLUMNS,
)
from ..session import cut_lineage, new_work_folder, use_utc
from ..sources.files import write_folder
from ..sources.keyed import KeyedTable
from ..sources.search import reindex_mapping
from ..sources.tables import read_messages, read_table
from . import backfill, replay


def _accepted(
    spark: SparkSession, tables_dir: str, one_per_seq: bool = True, columns: list[str] | None = None
) -> DataFrame:
    """Accepted transactions; with ``columns``, only those plus ``seq``, one row per seq."""
    use_utc(spark)
    messages = read_messages(spark, tables_dir)
    if columns is None:
        return dec.decode_transactions(messages, on_error="quarantine", one_per_seq=one_per_seq)
    tx = dec.decode_transactions(messages, on_error="quarantine", one_per_seq=False)
    return dec.one_row_per_seq(tx.select("seq", *columns))


# Columns the totals read (copies are removed after this projection, so the
# de-duplication shuffle carries only these).
_TOTALS_COLUMNS = ["product_category", "transaction_date", "total_amount"]
_DATED_COLUMNS = ["transaction_date", "total_amount"]


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lat.latest_transactions(_accepted(spark, tables_dir, one_per_seq=False))


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions of every accepted message, one row per ``seq``."""
    return _accepted(spark, tables_dir)


def quarantine_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages with a reason, written to a quarantine folder."""
    use_utc(spark)
    rejected = dec.quarantine_messages(read_messages(spark, tables_dir))
    return write_folder(rejected, new_work_folder(spark, "quarantine"))


def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-arriving accepted version of each transaction id."""
    return _latest(spark, tables_dir)


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time sales per category, dated by the category's first arrival."""
    return tot.sales_by_category(_accepted(spark, tables_dir, columns=_TOTALS_COLUMNS))


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time sales per UTC year and month."""
    return tot.sales_by_month(_accepted(spark, tables_dir, columns=_DATED_COLUMNS))


def sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time sales per UTC date."""
    return tot.sales_by_day(_accepted(spark, tables_dir, columns=_DATED_COLUMNS))


def sales_by_day_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time sales per UTC date and category."""
    return tot.sales_by_day_category(_accepted(spark, tables_dir, columns=_TOTALS_COLUMNS))


def reconciled_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category totals over the latest version of each transaction."""
    return tot.sales_by_category(_latest(spark, tables_dir))


def reconciled_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month totals over the latest version of each transaction."""
    return tot.sales_by_month(_latest(spark, tables_dir))


def reconciled_sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day totals over the latest version of each transaction."""
    return tot.sales_by_day(_latest(spark, tables_dir))


def reconciled_sales_by_day_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-and-category totals over the latest version of each transaction."""
    return tot.sales_by_day_category(_latest(spark, tables_dir))


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted message with its category, month and day totals so far."""
    use_utc(spark)
    messages = read_messages(spark, tables_dir)
    span = run.choose_chunk_span(messages)
    tx = dec.decode_transactions(messages, on_error="quarantine", one_per_seq=False)
    return run.running_totals(tx, chunk_span=span)


def repeated_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids sent more than once, with what they add to the totals."""
    return lat.repeated_transaction_ids(_accepted(spark, tables_dir, one_per_seq=False))


def compact_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic compacted to its last message per key, written as a new folder."""
    use_utc(spark)
    compacted = lat.compact_topic(read_messages(spark, tables_dir))
    return write_folder(compacted, new_work_folder(spark, "compacted-topic"))


def grain_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group counts and grand totals of every grain, for both bases.

    The topic is decoded once; the narrow decoded rows are saved in the
    checkpoint folder and both bases are derived from that copy.
    """
    tx = _accepted(spark, tables_dir, one_per_seq=False)
    narrow = cut_lineage(tx.select("seq", "transaction_id", *_TOTALS_COLUMNS))
    return tot.grain_totals_check(
        dec.one_row_per_seq(narrow.drop("transaction_id")),
        lat.keep_latest(narrow, ["transaction_id"]),
    )


def rebuild_totals_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, month and category totals rebuilt from the stored transactions table."""
    use_utc(spark)
    return tot.rebuild_totals_from_table(read_table(spark, tables_dir, "stored_transactions"))


def totals_table_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose stored total disagrees with the total recomputed from the topic."""
    stored = read_table(spark, tables_dir, "stored_day_totals")
    computed = tot.sales_by_day(_accepted(spark, tables_dir, columns=_DATED_COLUMNS))
    drift = tot.totals_drift(stored, computed, ["transaction_date"])
    return drift


# Documents ------------------------------------------------------------------

# Mapping the reindexed copy declares: its sale date is UTC text to the second.
REINDEX_MAPPING = json.dumps(reindex_mapping())


def _search_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing search index, or no documents when it does not exist."""
    try:
        return read_table(spark, tables_dir, "search_docs")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], INDEX_SCHEMA)
        raise


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One search document per transaction id, from its latest version."""
    return doc.encode_documents(_latest(spark, tables_dir))


def startup_reindex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the search index with dates as UTC text; reject documents without one.

    Writes the target (keyed by ``doc_id``), its mapping and the rejects under
    a fresh folder, and returns the copied documents.
    """
    use_utc(spark)
    copied, rejected = doc.reindex_documents(_search_docs(spark, tables_dir))
    folder = new_work_folder(spark, "reindex")
    spark.createDataFrame([(REINDEX_MAPPING,)], "mapping string").write.mode("overwrite").json(
        f"{folder}/mapping"
    )
    write_folder(rejected, f"{folder}/rejected")
    return write_folder(copied, f"{folder}/index")


def index_documents_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index with the latest documents merged in, written as a new folder."""
    index = _search_docs(spark, tables_dir)
    merged = doc.merge_documents(index, doc.encode_documents(_latest(spark, tables_dir)))
    return write_folder(merged, new_work_folder(spark, "index"))


def index_table_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on which the search index and the transactions table disagree."""
    use_utc(spark)
    return doc.index_table_drift(
        _search_docs(spark, tables_dir), read_table(spark, tables_dir, "stored_transactions")
    )


def late_sale_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late sales arrive, per UTC date of arrival."""
    use_utc(spark)
    return lateness.late_sale_profile(read_messages(spark, tables_dir))


def transaction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each transaction with the time it was valid, written to a folder."""
    use_utc(spark)
    messages = read_messages(spark, tables_dir)
    versions = history.transaction_history(messages, run.choose_chunk_span(messages))
    return write_folder(versions, new_work_folder(spark, "history"))


def month_close_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's sales changed after it ended, by late sales and corrections."""
    use_utc(spark)
    return history.month_close_changes(read_messages(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers return, and what they spend, by month of their first sale."""
    return history.customer_cohorts(_latest(spark, tables_dir))


# Publishing and synthetic data ---------------------------------------------


def publish_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored transactions as keyed wire-form messages, written to a folder."""
    use_utc(spark)
    messages = pub.publish_transactions(read_table(spark, tables_dir, "stored_transactions"))
    return write_folder(messages, new_work_folder(spark, "published"))


# Seed of the synthetic jobs over a tables folder.
SYNTHETIC_SEED = 42


def _synthetic_count(spark: SparkSession, tables_dir: str) -> int:
    """As many synthetic sales as the topic holds messages."""
    return read_messages(spark, tables_dir).count()


def generate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic sales from the product catalogue, as many as the topic has messages."""
    use_utc(spark)
    catalogue = read_table(spark, tables_dir, "product_catalogue")
    return gen.generate_transactions(
        spark, catalogue, _synthetic_count(spark, tables_dir), SYNTHETIC_SEED
    )


def sales_message_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic sales published as keyed messages, written to a folder."""
    tx = generate_transactions(spark, tables_dir)
    return write_folder(pub.publish_transactions(tx), new_work_folder(spark, "produced"))


# Upserts --------------------------------------------------------------------


def _stored(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A table as an earlier run left it, empty when it does not exist."""
    try:
        return read_table(spark, tables_dir, name).select(*schema.fieldNames())
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def _upsert_into_copy(
    spark: SparkSession, tables_dir: str, name: str, schema, key: list[str], batch: DataFrame
) -> DataFrame:
    """Merge ``batch`` into stored table ``name``, writing the result to a fresh keyed table.

    The stored table is the target as an earlier run left it (empty when it
    does not exist); the merged table is written once, as version 1.
    """
    stored = _stored(spark, tables_dir, name, schema)
    batch = cut_lineage(batch)  # the merge reads it twice, the topic is decoded once
    table = KeyedTable(spark, new_work_folder(spark, name), schema, key)
    table.write_version(ups.merge_by_key(stored, batch, key), 1)
    return table.read(1)


def upsert_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored transactions table after merging the latest decoded versions."""
    batch = _latest(spark, tables_dir).select(*COLUMNS)
    return _upsert_into_copy(
        spark, tables_dir, "stored_transactions", TRANSACTION_SCHEMA, TRANSACTIONS_KEY, batch
    )


def upsert_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ids the transaction upsert inserts, updates or leaves unchanged."""
    use_utc(spark)
    target = _stored(spark, tables_dir, "stored_transactions", TRANSACTION_SCHEMA)
    batch = _latest(spark, tables_dir).select(*COLUMNS)
    return ups.change_summary(target, batch, TRANSACTIONS_KEY, VALUE_COLUMNS)


def upsert_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored category totals after writing the all-time category totals."""
    return _upsert_into_copy(
        spark,
        tables_dir,
        "stored_category_totals",
        CATEGORY_TOTALS_SCHEMA,
        CATEGORY_TOTALS_KEY,
        sales_by_category(spark, tables_dir),
    )


def upsert_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored month totals after writing the all-time month totals."""
    return _upsert_into_copy(
        spark,
        tables_dir,
        "stored_month_totals",
        MONTH_TOTALS_SCHEMA,
        MONTH_TOTALS_KEY,
        sales_by_month(spark, tables_dir),
    )


def upsert_sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored day totals after writing the all-time day totals."""
    return _upsert_into_copy(
        spark,
        tables_dir,
        "stored_day_totals",
        DAY_TOTALS_SCHEMA,
        DAY_TOTALS_KEY,
        sales_by_day(spark, tables_dir),
    )


# Backfill -------------------------------------------------------------------


def batch_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole topic once into fresh tables, a fresh index and a quarantine.

    The topic is decoded once; the decoded rows are saved in the shared
    folder and every output is derived from that copy. Returns one row per
    output with its row count and grand total.
    """
    use_utc(spark)
    folder = new_work_folder(spark, "backfill")
    return backfill.replay_topic(read_messages(spark, tables_dir), folder)


def month_totals_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose stored total disagrees with the total recomputed from the topic."""
    stored = read_table(spark, tables_dir, "stored_month_totals")
    computed = tot.sales_by_month(_accepted(spark, tables_dir, columns=_DATED_COLUMNS))
    return tot.totals_drift(stored, computed, ["year", "month"])


def category_totals_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored category rows that disagree with the all-time category totals.

    Keyed by (transaction_date, category) as the stored table is: a stored
    row under another date than the category's first arrival, or a total
    that differs by half a cent or more, is drift.
    """
    stored = read_table(spark, tables_dir, "stored_category_totals")
    computed = tot.sales_by_category(_accepted(spark, tables_dir, columns=_TOTALS_COLUMNS))
    return tot.totals_drift(stored, computed, ["transaction_date", "category"])


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages counted per reason, to watch payload faults over time."""
    use_utc(spark)
    rejected = dec.quarantine_messages(read_messages(spark, tables_dir))
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages that a repair saves, brought into the transactions table and the totals."""
    use_utc(spark)
    return replay.replay_quarantine(read_messages(spark, tables_dir), new_work_folder(spark, "replay"))


def payload_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types of all payloads per day of arrival, to notice new ones."""
    use_utc(spark)
    return payload_fields.payload_field_drift(read_messages(spark, tables_dir))


def monthly_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's sales per product, with catalogue details, rank and the month before."""
    return products.monthly_product_report(
        _latest(spark, tables_dir), read_table(spark, tables_dir, "product_catalogue")
    )


def reindex_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a copy of the live index changes after the latest documents were merged into it."""
    use_utc(spark)
    folder = new_work_folder(spark, "reindex-changes")
    reindex.copy_changes(_search_docs(spark, tables_dir), folder)
    return reindex.copy_changes(index_documents_merge(spark, tables_dir), folder)
