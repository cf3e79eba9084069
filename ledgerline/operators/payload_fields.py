"""Which fields and value types the producers send, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.dates import utc_date
from ..schema import JSON_NAMES
from ..session import cut_lineage, setting
from .decode import once
from .documents import is_one_value

#: What the types of JSON values are called in a schema, up to its first bracket; all others are numbers.
TYPE_NAMES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def payload_field_drift(messages: DataFrame) -> DataFrame:
    """Messages per UTC date of arrival, top-level field and type of its value.

    Every payload that is one JSON object counts, accepted or not; copies of a
    message count once, and of a repeated name the last value. ``known`` marks
    the fields of a sale, ``is_new`` the first date a field came with this type.
    """
    with setting(messages.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        fields = F.when(is_one_value(F.col("msg_value")), F.try_parse_json("msg_value"))
        parsed = messages.select("seq", "log_time", once(F.try_variant_get(fields, "$", "map<string,variant>").alias("fields")))
        kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
        names = F.create_map(*(F.lit(text) for pair in TYPE_NAMES.items() for text in pair))
        sent = parsed.select("seq", utc_date(F.col("log_time")).alias("arrival_date"), F.explode("fields").alias("field", "value"))
        typed = sent.select("seq", "arrival_date", "field", F.coalesce(names[kind], F.lit("number")).alias("type"))
        daily = cut_lineage(
            typed.groupBy("arrival_date", "field", "type").agg(F.count_distinct("seq").alias("messages"))
        )
    first = F.min("arrival_date").over(W.partitionBy("field", "type"))
    return daily.select(
        "*", F.col("field").isin(*JSON_NAMES).alias("known"), (F.col("arrival_date") == first).alias("is_new")
    )
