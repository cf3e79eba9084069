"""Decode sale messages into typed transactions, or quarantine them.

The topic carries one JSON object per message. Decoding keeps the object only
when every rule of :mod:`ledgerline.functions.decode` holds; otherwise the
message is rejected with the first fault found. Copies of one message (rows
with the same ``seq``) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.decode import (
    field_names,
    is_flat_object,
    parsed_values,
    raw_fields,
    rejection_reason,
    typed_columns,
)
from ..schema import COLUMNS

ON_ERROR_MODES = ("quarantine", "fail")


def once(*columns: Column) -> Column:
    """Evaluate ``columns`` exactly once per row, as generated columns.

    Filters on a projected expression are normally pushed below the
    projection by inlining it, which would repeat the JSON parse for every
    field a rule reads. A one-element ``inline`` is a generator, which the
    optimizer does not inline or push filters through.
    """
    return F.inline(F.array(F.struct(*columns)))


def classify_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message with its typed columns and ``reason`` (null if accepted).

    Keeps ``seq``, ``msg_key``, ``msg_value`` and the columns in ``keep``. Each payload is parsed once;
    the typed columns are only meaningful where ``reason`` is null. Values and rules have steps
    of their own: as one expression they make a method too long for the JVM to compile.
    """
    parsed = messages.select(
        "seq",
        "msg_key",
        "msg_value",
        *keep,
        once(
            raw_fields(F.col("msg_value")).alias("_raw"),
            field_names(F.col("msg_value")).alias("_names"),
            is_flat_object(F.col("msg_value")).alias("_flat"),
        ),
    )
    raw, names, values = F.col("_raw"), F.col("_names"), F.col("_values")
    read = parsed.select("*", once(F.struct(*parsed_values(raw)).alias("_values")))
    judged = read.select(
        "*", once(rejection_reason(F.col("msg_value"), raw, F.col("_flat"), names, values).alias("reason"))
    )
    return judged.select("seq", "msg_key", "msg_value", *keep, "reason", *typed_columns(raw, values))


def fail_on_reject(classified: DataFrame) -> DataFrame:
    """Stop the job at a rejected message instead of diverting it."""
    check = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(
            F.concat(
                F.lit("rejected sale message seq="),
                F.col("seq").cast("string"),
                F.lit(": "),
                F.col("reason"),
            )
        ),
    ).otherwise(F.lit(True))
    return classified.filter(check.cast("boolean"))


def decode_transactions(
    messages: DataFrame, on_error: str = "fail", one_per_seq: bool = True
) -> DataFrame:
    """Typed transactions of the accepted messages, with their ``seq``.

    ``on_error="fail"`` raises on the first rejected message the job meets;
    ``"quarantine"`` drops rejects here (see :func:`quarantine_messages`).
    With ``one_per_seq`` copies of a message are removed; consumers that are
    insensitive to copies (latest version per id) can skip that shuffle, and
    consumers that need few columns should select them and call
    :func:`one_row_per_seq` themselves, which shuffles less.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    classified = classify_messages(messages)
    if on_error == "fail":
        classified = fail_on_reject(classified)
    accepted = classified.filter(F.col("reason").isNull()).select(*COLUMNS, "seq")
    return one_row_per_seq(accepted) if one_per_seq else accepted


def one_row_per_seq(df: DataFrame) -> DataFrame:
    """Remove copies of a message: rows with equal ``seq`` are equal throughout.

    Because a copy repeats every column, a plain distinct is the same as
    keeping one row per ``seq``; it plans as a hash aggregation on the kept
    columns, with map-side de-duplication before the shuffle.
    """
    return df.distinct()


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages, one per ``seq``, with the raw key, payload and reason."""
    rejected = (
        classify_messages(messages)
        .filter(F.col("reason").isNotNull())
        .select("seq", "msg_key", "msg_value", "reason")
    )
    return one_row_per_seq(rejected)


# DuckDB statement over a view ``sale_messages`` with the same decoding rules:
# one row per message with its typed columns and rejection reason.
CLASSIFIED_MESSAGES_SQL = r"""
classified_raw AS (
  SELECT seq, msg_key, msg_value,
    CASE WHEN json_valid(msg_value) THEN CASE WHEN json_type(msg_value) = 'OBJECT'
         THEN json_keys(msg_value) END END AS names,
    CASE WHEN json_valid(msg_value) THEN CASE WHEN json_type(msg_value) = 'OBJECT'
         THEN json_extract_string(msg_value, ['$.transactionId', '$.productId',
           '$.productName', '$.productBrand', '$.productCategory', '$.productPrice',
           '$.productQuantity', '$.totalAmount', '$.currency', '$.paymentMethod',
           '$.customerId', '$.transactionDate']) END END AS f
  FROM sale_messages
),
classified_fields AS (
  SELECT seq, msg_key, msg_value, names,
    f[1] AS t_id, f[2] AS t_pid, f[3] AS t_name, f[4] AS t_brand, f[5] AS t_cat,
    f[6] AS t_price, f[7] AS t_qty, f[8] AS t_amount, f[9] AS t_cur, f[10] AS t_pay,
    f[11] AS t_cust, f[12] AS t_date,
    regexp_extract(f[12], '^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]+))?(Z|([+-])([0-9]{2}):?([0-9]{2}))?$',
                   ['y', 'mo', 'd', 'h', 'mi', 's', 'fx', 'fr', 'z', 'sign', 'oh', 'om']) AS g
  FROM classified_raw
),
classified_values AS (
  SELECT *,
    CASE WHEN regexp_matches(t_pid, '^-?[0-9]+$') AND length(t_pid) <= 11
              AND TRY_CAST(t_pid AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN TRY_CAST(t_pid AS INTEGER) END AS v_pid,
    CASE WHEN regexp_matches(t_qty, '^-?[0-9]+$') AND length(t_qty) <= 11
              AND TRY_CAST(t_qty AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN TRY_CAST(t_qty AS INTEGER) END AS v_qty,
    CASE WHEN regexp_matches(t_price, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              AND isfinite(TRY_CAST(t_price AS DOUBLE))
         THEN TRY_CAST(t_price AS DOUBLE) END AS v_price,
    CASE WHEN regexp_matches(t_amount, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              AND isfinite(TRY_CAST(t_amount AS DOUBLE))
         THEN TRY_CAST(t_amount AS DOUBLE) END AS v_amount,
    CASE
      WHEN regexp_matches(t_date, '^-?[0-9]+$') THEN
        CASE WHEN length(t_date) <= 16
                  AND TRY_CAST(t_date AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
             THEN epoch_ms(TRY_CAST(t_date AS BIGINT)) END
      WHEN regexp_matches(t_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})$') THEN
        TRY(make_timestamp(TRY_CAST(substr(t_date, 1, 4) AS BIGINT), TRY_CAST(substr(t_date, 6, 2) AS BIGINT),
                           TRY_CAST(substr(t_date, 9, 2) AS BIGINT), 0, 0, 0))
      WHEN regexp_matches(t_date, '^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]+))?(Z|([+-])([0-9]{2}):?([0-9]{2}))?$')
           AND TRY_CAST(g.h AS INT) <= 23 AND TRY_CAST(g.mi AS INT) <= 59
           AND COALESCE(TRY_CAST(NULLIF(g.s, '') AS INT), 0) <= 59
           AND COALESCE(TRY_CAST(NULLIF(g.om, '') AS INT), 0) <= 59
           AND COALESCE(TRY_CAST(NULLIF(g.oh, '') AS INT), 0) * 60
               + COALESCE(TRY_CAST(NULLIF(g.om, '') AS INT), 0) <= 18 * 60 THEN
        make_timestamp(
          epoch_us(TRY(make_timestamp(TRY_CAST(g.y AS BIGINT), TRY_CAST(g.mo AS BIGINT), TRY_CAST(g.d AS BIGINT),
                                      TRY_CAST(g.h AS BIGINT), TRY_CAST(g.mi AS BIGINT),
                                      COALESCE(TRY_CAST(NULLIF(g.s, '') AS DOUBLE), 0))))
          + COALESCE(TRY_CAST(rpad(substr(g.fr, 1, 3), 3, '0') AS BIGINT), 0) * 1000
          - (CASE WHEN g.sign = '-' THEN -1 ELSE 1 END)
            * (COALESCE(TRY_CAST(NULLIF(g.oh, '') AS BIGINT), 0) * 3600
               + COALESCE(TRY_CAST(NULLIF(g.om, '') AS BIGINT), 0) * 60) * 1000000)
    END AS v_date
  FROM classified_fields
),
classified AS (
  SELECT seq, msg_key, msg_value,
    CASE
      WHEN msg_value IS NULL OR msg_value = '' THEN 'empty payload'
      WHEN names IS NULL THEN 'malformed JSON or not an object'
      WHEN len(list_filter(names, lambda x: NOT list_contains(['transactionId', 'productId',
             'productName', 'productBrand', 'productCategory', 'productPrice',
             'productQuantity', 'totalAmount', 'currency', 'paymentMethod',
             'customerId', 'transactionDate'], x))) > 0
        THEN 'unknown field ' || list_filter(names, lambda x: NOT list_contains(['transactionId',
             'productId', 'productName', 'productBrand', 'productCategory', 'productPrice',
             'productQuantity', 'totalAmount', 'currency', 'paymentMethod', 'customerId',
             'transactionDate'], x))[1]
      WHEN t_id IS NULL THEN 'missing transactionId'
      WHEN t_cat IS NULL THEN 'missing productCategory'
      WHEN COALESCE(length(t_id) > 255, FALSE) OR COALESCE(length(t_name) > 255, FALSE)
           OR COALESCE(length(t_brand) > 255, FALSE) OR COALESCE(length(t_cat) > 255, FALSE)
           OR COALESCE(length(t_cur) > 255, FALSE) OR COALESCE(length(t_pay) > 255, FALSE)
           OR COALESCE(length(t_cust) > 255, FALSE) THEN 'text over 255 characters'
      WHEN t_pid IS NOT NULL AND v_pid IS NULL THEN 'productId is not an integer'
      WHEN t_qty IS NOT NULL AND v_qty IS NULL THEN 'productQuantity is not an integer'
      WHEN t_price IS NOT NULL AND v_price IS NULL THEN 'productPrice is not a finite number'
      WHEN t_amount IS NOT NULL AND v_amount IS NULL THEN 'totalAmount is not a finite number'
      WHEN t_date IS NULL THEN 'missing transactionDate'
      WHEN v_date IS NULL THEN 'invalid transactionDate'
    END AS reason,
    t_id AS transaction_id, COALESCE(v_pid, 0) AS product_id, t_name AS product_name,
    t_brand AS product_brand, t_cat AS product_category, COALESCE(v_price, 0.0) AS product_price,
    COALESCE(v_qty, 0) AS product_quantity, COALESCE(v_amount, 0.0) AS total_amount,
    t_cur AS currency, t_pay AS payment_method, t_cust AS customer_id,
    v_date AS transaction_date
  FROM classified_values
),
decoded AS (
  SELECT DISTINCT ON (seq) transaction_id, product_id, product_name, product_brand,
    product_category, product_price, product_quantity, total_amount, currency,
    payment_method, customer_id, transaction_date, seq
  FROM classified WHERE reason IS NULL
  ORDER BY seq
),
latest AS (
  SELECT * FROM decoded
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
)
"""
