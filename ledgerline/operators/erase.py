"""Erase customers from the topic, the transactions table and the search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import setting
from ..sources.files import write_folder
from .decode import once
from .documents import document_json, is_one_value


def _without_customers(rows: DataFrame, text: str, customers: DataFrame) -> DataFrame:
    """Set ``customerId`` to null in the JSON objects of column ``text`` that name a listed customer.

    Adds ``erased``. Other texts and other fields stay as they are.
    """
    # Only the text and the customer go through the join; the few texts to change are parsed again after it.
    parsed = F.when(is_one_value(F.col(text)), F.try_parse_json(text))
    read = rows.select("*", once(F.try_variant_get(parsed, "$.customerId", "string").alias("_customer")))
    listed = customers.select(F.col("customer_id").alias("_customer"), F.lit(True).alias("erased"))
    nobody = F.try_parse_json(F.lit("null"))
    fields = F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")
    cleaned = F.transform_values(fields, lambda name, value: F.when(name == "customerId", nobody).otherwise(value))
    return (
        read.join(listed, "_customer", "left")
        .withColumn("erased", F.coalesce("erased", F.lit(False)))
        .withColumn(text, F.when(F.col("erased"), F.to_json(cleaned)).otherwise(F.col(text)))
        .select(*rows.columns, "erased")
    )


def erase_customers(
    customers: DataFrame, messages: DataFrame, transactions: DataFrame, index: DataFrame, folder: str
) -> DataFrame:
    """Write all three stores without the customers' ids under ``folder``: ``topic``, ``table``, ``index``.

    ``customers`` has ``customer_id``; ids match exactly. Returns one row per
    record that changed: ``store, record_id`` and its new ``content`` as JSON.
    Nothing else about a record changes, so totals stay the same. A repeated
    name in a JSON object counts by its last value.
    """
    # The list may take a pass over the whole topic, and three stores read it. It names people, so it is not written.
    customers = customers.where("customer_id IS NOT NULL").select("customer_id").distinct().persist()
    listed = customers.withColumn("erased", F.lit(True))
    table = transactions.join(listed, "customer_id", "left").withColumn("erased", F.coalesce("erased", F.lit(False)))
    kept = F.when(~F.col("erased"), F.col("customer_id"))
    with setting(messages.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        cleaned = {
            "topic": _without_customers(messages, "msg_value", customers),
            "table": table.withColumn("customer_id", kept).select(*transactions.columns, "erased"),
            "index": _without_customers(index, "doc", customers),
        }
        try:
            stores = {name: write_folder(rows, f"{folder}/{name}") for name, rows in cleaned.items()}
        finally:
            customers.unpersist()

    def changed(name: str, key: str, content: Column) -> DataFrame:
        rows = stores[name].where("erased")
        return rows.select(F.lit(name).alias("store"), F.col(key).cast("string").alias("record_id"), content.alias("content"))

    return (
        changed("topic", "seq", F.col("msg_value")).distinct()
        .unionByName(changed("table", "transaction_id", document_json(stores["table"])))
        .unionByName(changed("index", "doc_id", F.col("doc")))
    )
