"""Search documents: encode transactions, reindex dates, merge and audit an index.

A document is compact JSON text with the 12 camelCase fields, keyed by the
transaction id. Nulls are written as ``null`` and the sale date is epoch
milliseconds. The reindex rewrites only that date, as UTC text to the second,
and keeps every other field and value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import epoch_millis, utc_second_text
from ..functions.decode import MAX_EPOCH_MILLIS, MIN_EPOCH_MILLIS, field_names, raw_fields
from ..schema import TRANSACTION_FIELDS
from .decode import once

# The date field as it stands in a document's text.
DATE_NAME = r'"transactionDate"\s*:'
DATE_FIELD = DATE_NAME + r"\s*-?[0-9]+"


def document_json(tx: DataFrame) -> Column:
    """The JSON text of one transaction row, nulls kept, date in epoch milliseconds."""
    fields = []
    for json_name, column, _ in TRANSACTION_FIELDS:
        value = F.col(column)
        if json_name == "transactionDate":
            value = epoch_millis(value)
        fields.append(value.alias(json_name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_documents(latest: DataFrame) -> DataFrame:
    """One document per transaction id: ``id`` and ``doc``."""
    return latest.select(F.col("transaction_id").alias("id"), document_json(latest).alias("doc"))


def _parsed(doc: Column) -> Column:
    """The document as a variant under ``$.doc``; null if it is malformed."""
    return F.try_parse_json(F.concat(F.lit('{"doc":'), doc, F.lit("}")))


def is_one_value(doc: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    Wrapped in an object, before and after another field, anything that follows
    the value adds a name, repeats one or cuts one off.
    """
    first = field_names(F.concat(F.lit('{"doc":'), doc, F.lit(',"end":1}')))
    last = field_names(F.concat(F.lit('{"end":1,"doc":'), doc, F.lit("}")))
    names = F.array(F.lit("doc"), F.lit("end"))
    return F.coalesce((first == names) & (last == F.reverse(names)), F.lit(False))


def _date_millis(parsed: Column) -> Column:
    """The top-level date of a :func:`_parsed` document when it is an integer; null otherwise."""
    date = F.try_variant_get(parsed, "$.doc.transactionDate", "variant")
    millis = F.when(F.schema_of_variant(date) == "BIGINT", F.try_variant_get(date, "$", "bigint"))
    return F.when(millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)


def reindex_documents(docs: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Rewrite each document's epoch-millisecond date as UTC ``yyyy-MM-ddTHH:mm:ss``.

    Returns ``(copied, rejected)``. ``copied`` has ``doc_id`` and the rewritten
    ``doc``; documents that are not JSON objects or whose date is missing,
    null, text, fractional or outside years 1 to 9999 go to ``rejected`` with a
    reason. Both keep the columns in ``keep``. Dates inside nested objects stay as they are. Milliseconds are
    dropped toward the earlier second. Rerunning on the same source gives the
    same documents.
    """
    return split_reindexed(reindexed_or_rejected(docs, keep))


def split_reindexed(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The copied and the rejected ones of :func:`reindexed_or_rejected`."""
    return documents.where("reason IS NULL").drop("reason"), documents.where("reason IS NOT NULL")


def reindexed_or_rejected(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every document, rewritten as in :func:`reindex_documents`, or as it was with a ``reason``.

    For callers that store this before they split it, so that documents are parsed once.
    """
    parsed = docs.select("doc_id", "doc", *keep, once(_parsed(F.col("doc")).alias("_parsed")))
    is_object = F.col("_parsed").isNotNull() & F.col("doc").rlike(r"^\s*\{") & is_one_value(F.col("doc"))
    checked = parsed.select("*", once(is_object.alias("_is_object"), _date_millis(F.col("_parsed")).alias("_millis")))
    reason = F.coalesce(
        F.when(~F.col("_is_object"), F.lit("not a JSON object")),
        F.when(F.col("_millis").isNull(), F.lit("transactionDate is not epoch milliseconds")),
    )
    text = utc_second_text(F.col("_millis"))
    in_place = F.regexp_replace("doc", F.lit(DATE_FIELD), F.concat(F.lit('"transactionDate":"'), text, F.lit('"')))
    rebuilt = F.transform_values(
        F.try_variant_get("_parsed", "$.doc", "map<string,variant>"),
        lambda name, value: F.when(name == "transactionDate", text.cast("variant")).otherwise(value),
    )
    # Nested objects may have a date of their own; only then is the document written anew.
    only_one = F.regexp_count("doc", F.lit(DATE_NAME)) == 1
    rewritten = F.when(only_one, in_place).otherwise(F.to_json(rebuilt))
    return checked.select(
        "doc_id", F.when(reason.isNull(), rewritten).otherwise(F.col("doc")).alias("doc"), *keep, reason.alias("reason")
    )


def merge_documents(index: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Merge ``(id, doc)`` documents into an index of ``(doc_id, doc, doc_version)``.

    A new document replaces the stored one and takes the next version (1 for
    a new id); other documents keep their document and version.
    """
    old = index.select("doc_id", F.col("doc").alias("_old_doc"), F.col("doc_version").alias("_old_version"))
    new = new_docs.select(F.col("id").alias("doc_id"), F.col("doc").alias("_new_doc"))
    merged = old.join(new, on="doc_id", how="full_outer")
    has_new = F.col("_new_doc").isNotNull()
    return merged.select(
        "doc_id",
        F.when(has_new, F.col("_new_doc")).otherwise(F.col("_old_doc")).alias("doc"),
        F.when(has_new, F.coalesce(F.col("_old_version"), F.lit(0)) + 1)
        .otherwise(F.col("_old_version"))
        .cast("long")
        .alias("doc_version"),
    )


def index_table_drift(index: DataFrame, table: DataFrame) -> DataFrame:
    """Ids on which an index and a transactions table disagree.

    ``status`` is ``only_in_index``, ``only_in_table`` or ``differs``. Text
    compares exactly, numbers by value, null only equals null, and the date
    against the column's epoch milliseconds; a missing field or a date that is
    not a JSON integer is a difference.
    """
    names = field_names(F.col("doc"))
    parsed = index.select(
        F.col("doc_id").alias("transaction_id"),
        raw_fields(F.col("doc")).alias("_raw"),
        names.alias("_names"),
        _date_millis(_parsed(F.col("doc"))).alias("_millis"),
        F.lit(True).alias("_in_index"),
    )
    rows = table.select(
        *[F.col(c).alias(f"_t_{c}") for _, c, _ in TRANSACTION_FIELDS],
        F.col("transaction_id"),
        F.lit(True).alias("_in_table"),
    )
    joined = parsed.join(rows, on="transaction_id", how="full_outer")
    same = F.col("_names").isNotNull()
    for json_name, column, dtype in TRANSACTION_FIELDS:
        present = F.coalesce(F.array_contains(F.col("_names"), json_name), F.lit(False))
        text = F.col("_raw")[json_name]
        stored = F.col(f"_t_{column}")
        if json_name == "transactionDate":
            equal = F.col("_millis").eqNullSafe(epoch_millis(stored)) & F.col("_millis").isNotNull()
            equal = equal | (text.isNull() & stored.isNull() & present)
        elif isinstance(dtype, T.StringType):
            equal = text.eqNullSafe(stored)
        else:
            equal = text.try_cast("double").eqNullSafe(stored.cast("double")) & (
                text.isNull() | text.try_cast("double").isNotNull()
            )
        same = same & present & F.coalesce(equal, F.lit(False))
    status = (
        F.when(F.col("_in_table").isNull(), F.lit("only_in_index"))
        .when(F.col("_in_index").isNull(), F.lit("only_in_table"))
        .when(~same, F.lit("differs"))
    )
    return joined.select("transaction_id", status.alias("status")).filter(F.col("status").isNotNull())
