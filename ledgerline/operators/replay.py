"""Repair rejected messages whose fault is in the field names or a missing id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.decode import field_names, parsed_values, raw_fields, rejection_reason, typed_columns
from ..schema import COLUMNS, JSON_NAMES
from ..session import setting
from ..sources.files import write_folder
from .decode import once
from .documents import is_one_value


def name_in_any_case(name: str) -> str:
    """A pattern for ``name`` as a JSON field name in any case, letters written as ``\\u`` escapes included."""
    letters = (rf"(?:{c}|\\u00{ord(c.lower()):x}|\\u00{ord(c.upper()):x})" for c in name)
    return rf'(?i)(?<!\\)"{"".join(letters)}"(?=\s*:)'


def with_known_names(payload: Column, names: Column) -> Column:
    """The payload with wrongly cased names corrected, unless it has the right name as well."""
    for name in JSON_NAMES:
        wrong = F.when(F.array_contains(names, name), F.lit("(?!)")).otherwise(F.lit(name_in_any_case(name)))
        payload = F.regexp_replace(payload, wrong, F.lit(f'"{name}"'))
    return payload


def repair_messages(rejected: DataFrame, path: str) -> DataFrame:
    """Decode rejected messages after a repair and write them to ``path``.

    A name that differs from a known one only in case takes its place if that
    is lacking (the last one, if there are several); other unknown names are ignored, and a missing id
    becomes the message key. ``reason`` is null for the messages that the
    decoder's rules then accept; the others keep the fault that remains.
    """
    with setting(rejected.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        named = rejected.select(
            "seq", "msg_key", "msg_value", once(with_known_names(F.col("msg_value"), field_names(F.col("msg_value"))).alias("_text"))
        )
        values = F.try_variant_get(F.try_parse_json("_text"), "$", "map<string,variant>")
        parsed = named.select(
            "seq",
            "msg_key",
            "msg_value",
            once(
                raw_fields(F.col("_text")).alias("_raw"),
                F.when(is_one_value(F.col("_text")), values).alias("_values"),
            ),
        )
        raw = F.col("_raw").withField("transactionId", F.coalesce("_raw.transactionId", "msg_key"))
        known = F.map_values(F.map_filter("_values", lambda name, _: name.isin(*JSON_NAMES)))
        flat = ~F.exists(known, lambda value: F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"))
        typed = F.struct(*parsed_values(F.col("_raw")))
        no_names = F.when(F.col("_values").isNotNull(), F.array().cast("array<string>"))
        reason = rejection_reason(F.col("msg_value"), raw, flat, no_names, typed)
        return write_folder(
            parsed.select("seq", "msg_key", "msg_value", reason.alias("reason"), *typed_columns(raw, typed)), path
        )


def mark_latest(rescued: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add ``is_latest``: no accepted or rescued message of the same transaction came later."""
    ids = [rows.select("transaction_id", "seq") for rows in (accepted, rescued)]
    newest = ids[0].unionByName(ids[1]).groupBy("transaction_id").agg(F.max("seq").alias("_newest"))
    return rescued.join(newest, "transaction_id").select(*COLUMNS, "seq", (F.col("seq") == F.col("_newest")).alias("is_latest"))
