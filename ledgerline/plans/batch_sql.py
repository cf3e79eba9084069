"""DuckDB statements that state what each batch job returns.

They run over views named like the input tables (``sale_messages``,
``stored_transactions``, ``search_docs`` and the stored totals) and serve as
independent statements of the expected results in the tests. Timestamps come out as naive UTC
values; documents are compared as parsed JSON.
"""

from __future__ import annotations

from ..operators.decode import CLASSIFIED_MESSAGES_SQL
from ..schema import JSON_NAMES


def with_decoded(body: str) -> str:
    return "WITH " + CLASSIFIED_MESSAGES_SQL + ", " + body


# Reusable pieces: totals over decoded (all messages) or latest (one per id).
CENTS_SQL = "CAST(total_amount AS DECIMAL(18,2))"


def by_category_sql(source: str) -> str:
    return f"""
SELECT CAST(arg_min(transaction_date, seq) AS DATE) AS transaction_date,
       product_category AS category,
       CAST(SUM({CENTS_SQL}) AS DOUBLE) AS total_sales
FROM {source} GROUP BY product_category"""


def by_month_sql(source: str) -> str:
    return f"""
SELECT CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(SUM({CENTS_SQL}) AS DOUBLE) AS total_sales
FROM {source} GROUP BY 1, 2"""


def by_day_sql(source: str) -> str:
    return f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date,
       CAST(SUM({CENTS_SQL}) AS DOUBLE) AS total_sales
FROM {source} GROUP BY 1"""


def by_day_category_sql(source: str) -> str:
    return f"""
SELECT CAST(transaction_date AS DATE) AS transaction_date,
       product_category AS category,
       CAST(SUM({CENTS_SQL}) AS DOUBLE) AS total_sales
FROM {source} GROUP BY 1, 2"""


DECODE_TRANSACTIONS_SQL = with_decoded("x AS (SELECT 1) SELECT * FROM decoded")

QUARANTINE_MESSAGES_SQL = with_decoded(
    "x AS (SELECT 1) SELECT DISTINCT ON (seq) seq, msg_key, msg_value, reason "
    "FROM classified WHERE reason IS NOT NULL ORDER BY seq"
)

LATEST_TRANSACTIONS_SQL = with_decoded("x AS (SELECT 1) SELECT * FROM latest")

SALES_BY_CATEGORY_SQL = with_decoded("x AS (SELECT 1)" + by_category_sql("decoded"))
SALES_BY_MONTH_SQL = with_decoded("x AS (SELECT 1)" + by_month_sql("decoded"))
SALES_BY_DAY_SQL = with_decoded("x AS (SELECT 1)" + by_day_sql("decoded"))
SALES_BY_DAY_CATEGORY_SQL = with_decoded("x AS (SELECT 1)" + by_day_category_sql("decoded"))

RECONCILED_SALES_BY_CATEGORY_SQL = with_decoded("x AS (SELECT 1)" + by_category_sql("latest"))
RECONCILED_SALES_BY_MONTH_SQL = with_decoded("x AS (SELECT 1)" + by_month_sql("latest"))
RECONCILED_SALES_BY_DAY_SQL = with_decoded("x AS (SELECT 1)" + by_day_sql("latest"))
RECONCILED_SALES_BY_DAY_CATEGORY_SQL = with_decoded(
    "x AS (SELECT 1)" + by_day_category_sql("latest")
)

RUNNING_TOTALS_SQL = with_decoded(f"""
c AS (SELECT seq, transaction_id, product_category, CAST(transaction_date AS DATE) AS d,
             year(transaction_date) AS y, month(transaction_date) AS m, {CENTS_SQL} AS cents
      FROM decoded)
SELECT seq, transaction_id,
  CAST(SUM(cents) OVER (PARTITION BY product_category ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS category_total,
  CAST(SUM(cents) OVER (PARTITION BY y, m ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS month_total,
  CAST(SUM(cents) OVER (PARTITION BY d ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS day_total
FROM c""")

REPEATED_TRANSACTION_IDS_SQL = with_decoded(f"""
x AS (SELECT 1)
SELECT transaction_id, COUNT(*) AS messages,
  COUNT(DISTINCT {{'a': product_id, 'b': product_name, 'c': product_brand, 'd': product_category,
                   'e': product_price, 'f': product_quantity, 'g': total_amount, 'h': currency,
                   'i': payment_method, 'j': customer_id, 'k': transaction_date}}) AS versions,
  MIN(seq) AS first_seq, MAX(seq) AS last_seq,
  CAST(SUM({CENTS_SQL}) - arg_max({CENTS_SQL}, seq) AS DOUBLE) AS extra_amount
FROM decoded GROUP BY transaction_id HAVING COUNT(*) >= 2""")

COMPACT_TOPIC_SQL = """
SELECT seq, msg_key, msg_value, topic, kafka_partition, kafka_offset,
       timezone('UTC', log_time) AS log_time
FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC) AS rn
      FROM sale_messages WHERE msg_key IS NOT NULL)
WHERE rn = 1 AND msg_value IS NOT NULL"""

DOC_OBJECT_SQL = """json_object('transactionId', transaction_id, 'productId', product_id,
  'productName', product_name, 'productBrand', product_brand,
  'productCategory', product_category, 'productPrice', product_price,
  'productQuantity', product_quantity, 'totalAmount', total_amount,
  'currency', currency, 'paymentMethod', payment_method, 'customerId', customer_id,
  'transactionDate', epoch_ms(transaction_date))"""

ENCODE_DOCUMENTS_SQL = with_decoded(
    f"x AS (SELECT 1) SELECT transaction_id AS id, CAST({DOC_OBJECT_SQL} AS VARCHAR) AS doc FROM latest"
)

_DATE_TOKEN = r"""'"transactionDate"\s*:\s*(-?[0-9]+)(\s*[,}])'"""

STARTUP_REINDEX_SQL = f"""
WITH d AS (
  SELECT doc_id, doc,
    CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE FALSE END AS is_object,
    regexp_extract(doc, {_DATE_TOKEN}, 1) AS token
  FROM search_docs
), ok AS (
  SELECT doc_id, doc, CAST(token AS BIGINT) AS ms FROM d
  WHERE is_object AND token <> '' AND length(token) <= 18
)
SELECT doc_id,
  regexp_replace(doc, {_DATE_TOKEN},
    '"transactionDate":"' || strftime(epoch_ms(ms - (((ms % 1000) + 1000) % 1000)),
                                      '%Y-%m-%dT%H:%M:%S') || '"\\2') AS doc
FROM ok"""

INDEX_DOCUMENTS_MERGE_SQL = with_decoded(f"""
n AS (SELECT transaction_id AS doc_id, CAST({DOC_OBJECT_SQL} AS VARCHAR) AS doc FROM latest)
SELECT COALESCE(n.doc_id, s.doc_id) AS doc_id,
  CASE WHEN n.doc_id IS NOT NULL THEN n.doc ELSE s.doc END AS doc,
  CASE WHEN n.doc_id IS NOT NULL THEN COALESCE(s.doc_version, 0) + 1
       ELSE s.doc_version END AS doc_version
FROM search_docs s FULL OUTER JOIN n ON s.doc_id = n.doc_id""")

INDEX_TABLE_DRIFT_SQL = f"""
WITH d AS (
  SELECT doc_id,
    CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN json_keys(doc) END END AS names,
    CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT'
      THEN json_extract_string(doc, ['$.transactionId', '$.productId', '$.productName',
        '$.productBrand', '$.productCategory', '$.productPrice', '$.productQuantity',
        '$.totalAmount', '$.currency', '$.paymentMethod', '$.customerId',
        '$.transactionDate']) END END AS f,
    regexp_extract(doc, {_DATE_TOKEN}, 1) AS token
  FROM search_docs
), j AS (
  SELECT COALESCE(d.doc_id, t.transaction_id) AS transaction_id, d.doc_id AS in_index,
    t.transaction_id AS in_table, d.names, d.f,
    CASE WHEN d.token <> '' AND length(d.token) <= 18 THEN TRY_CAST(d.token AS BIGINT) END AS ms,
    t.*
  FROM d FULL OUTER JOIN stored_transactions t ON d.doc_id = t.transaction_id
), c AS (
  SELECT j.transaction_id AS tid, in_index, in_table,
    names IS NOT NULL
    AND list_contains(names, 'transactionId') AND f[1] IS NOT DISTINCT FROM j.transaction_id
    AND list_contains(names, 'productId')
      AND TRY_CAST(f[2] AS DOUBLE) IS NOT DISTINCT FROM CAST(product_id AS DOUBLE)
      AND (f[2] IS NULL OR TRY_CAST(f[2] AS DOUBLE) IS NOT NULL)
    AND list_contains(names, 'productName') AND f[3] IS NOT DISTINCT FROM product_name
    AND list_contains(names, 'productBrand') AND f[4] IS NOT DISTINCT FROM product_brand
    AND list_contains(names, 'productCategory') AND f[5] IS NOT DISTINCT FROM product_category
    AND list_contains(names, 'productPrice')
      AND TRY_CAST(f[6] AS DOUBLE) IS NOT DISTINCT FROM product_price
      AND (f[6] IS NULL OR TRY_CAST(f[6] AS DOUBLE) IS NOT NULL)
    AND list_contains(names, 'productQuantity')
      AND TRY_CAST(f[7] AS DOUBLE) IS NOT DISTINCT FROM CAST(product_quantity AS DOUBLE)
      AND (f[7] IS NULL OR TRY_CAST(f[7] AS DOUBLE) IS NOT NULL)
    AND list_contains(names, 'totalAmount')
      AND TRY_CAST(f[8] AS DOUBLE) IS NOT DISTINCT FROM total_amount
      AND (f[8] IS NULL OR TRY_CAST(f[8] AS DOUBLE) IS NOT NULL)
    AND list_contains(names, 'currency') AND f[9] IS NOT DISTINCT FROM currency
    AND list_contains(names, 'paymentMethod') AND f[10] IS NOT DISTINCT FROM payment_method
    AND list_contains(names, 'customerId') AND f[11] IS NOT DISTINCT FROM customer_id
    AND list_contains(names, 'transactionDate')
      AND ((ms IS NOT NULL AND ms = epoch_ms(transaction_date))
           OR (f[12] IS NULL AND transaction_date IS NULL)) AS same
  FROM j
)
SELECT tid AS transaction_id,
  CASE WHEN in_table IS NULL THEN 'only_in_index'
       WHEN in_index IS NULL THEN 'only_in_table'
       ELSE 'differs' END AS status
FROM c WHERE in_table IS NULL OR in_index IS NULL OR NOT COALESCE(same, FALSE)"""

PUBLISH_TRANSACTIONS_SQL = """
SELECT transaction_id AS msg_key,
  CAST(json_object('transactionId', transaction_id, 'productId', CAST(product_id AS VARCHAR),
    'productName', product_name, 'productBrand', product_brand,
    'productCategory', product_category, 'productPrice', product_price,
    'productQuantity', product_quantity, 'totalAmount', total_amount,
    'currency', currency, 'paymentMethod', payment_method, 'customerId', customer_id,
    'transactionDate', strftime(timezone('UTC', transaction_date), '%Y-%m-%d')) AS VARCHAR) AS msg_value
FROM stored_transactions"""

BATCH_BACKFILL_SQL = with_decoded(f"""
q AS (SELECT DISTINCT seq FROM classified WHERE reason IS NOT NULL)
SELECT 'transactions' AS output, COUNT(*) AS rows, CAST(SUM({CENTS_SQL}) AS DOUBLE) AS grand_total FROM latest
UNION ALL SELECT 'sales_by_category', COUNT(*), CAST(SUM(CAST(total_sales AS DECIMAL(18,2))) AS DOUBLE)
  FROM ({by_category_sql("decoded")})
UNION ALL SELECT 'sales_by_month', COUNT(*), CAST(SUM(CAST(total_sales AS DECIMAL(18,2))) AS DOUBLE)
  FROM ({by_month_sql("decoded")})
UNION ALL SELECT 'sales_by_day', COUNT(*), CAST(SUM(CAST(total_sales AS DECIMAL(18,2))) AS DOUBLE)
  FROM ({by_day_sql("decoded")})
UNION ALL SELECT 'transactions_index', COUNT(*), CAST(SUM({CENTS_SQL}) AS DOUBLE) FROM latest
UNION ALL SELECT 'quarantine', COUNT(*), CAST(NULL AS DOUBLE) FROM q""")

REBUILD_TOTALS_FROM_TABLE_SQL = f"""
WITH t AS (SELECT product_category, CAST(timezone('UTC', transaction_date) AS DATE) AS d,
                  {CENTS_SQL} AS cents FROM stored_transactions)
SELECT 'day' AS grain, d AS transaction_date, CAST(NULL AS INTEGER) AS year,
       CAST(NULL AS INTEGER) AS month, CAST(NULL AS VARCHAR) AS category,
       CAST(SUM(cents) AS DOUBLE) AS total_sales FROM t GROUP BY d
UNION ALL
SELECT 'month', NULL, CAST(year(d) AS INTEGER), CAST(month(d) AS INTEGER), NULL,
       CAST(SUM(cents) AS DOUBLE) FROM t GROUP BY 3, 4
UNION ALL
SELECT 'category', NULL, NULL, NULL, product_category, CAST(SUM(cents) AS DOUBLE)
FROM t GROUP BY product_category"""

TOTALS_TABLE_DRIFT_SQL = with_decoded(f"""
c AS ({by_day_sql("decoded")})
SELECT COALESCE(s.transaction_date, c.transaction_date) AS transaction_date,
       s.total_sales AS stored_total, c.total_sales AS computed_total
FROM stored_day_totals s FULL OUTER JOIN c ON s.transaction_date = c.transaction_date
WHERE s.total_sales IS NULL OR c.total_sales IS NULL
   OR abs(s.total_sales - c.total_sales) >= 0.005""")


def _grain_rows(basis: str, source: str) -> str:
    parts = []
    for grain, body in (
        ("category", by_category_sql(source)),
        ("month", by_month_sql(source)),
        ("day", by_day_sql(source)),
        ("day_category", by_day_category_sql(source)),
    ):
        parts.append(
            f"SELECT '{basis}' AS basis, '{grain}' AS grain, COUNT(*) AS groups, "
            f"CAST(SUM(CAST(total_sales AS DECIMAL(18,2))) AS DOUBLE) AS grand_total FROM ({body})"
        )
    return " UNION ALL ".join(parts)


GRAIN_TOTALS_CHECK_SQL = with_decoded(
    "x AS (SELECT 1) "
    + _grain_rows("all_messages", "decoded")
    + " UNION ALL "
    + _grain_rows("latest_per_id", "latest")
)

_TX_COLUMNS = (
    "transaction_id, product_id, product_name, product_brand, product_category, "
    "product_price, product_quantity, total_amount, currency, payment_method, "
    "customer_id, transaction_date"
)

UPSERT_TRANSACTIONS_SQL = with_decoded(f"""
x AS (SELECT 1)
SELECT {_TX_COLUMNS.replace('transaction_date', "timezone('UTC', transaction_date) AS transaction_date")}
FROM stored_transactions s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.transaction_id = s.transaction_id)
UNION ALL SELECT {_TX_COLUMNS} FROM latest""")

UPSERT_CHANGE_SUMMARY_SQL = with_decoded("""
j AS (
  SELECT CASE
    WHEN s.transaction_id IS NULL THEN 'inserted'
    WHEN l.product_id IS NOT DISTINCT FROM s.product_id
     AND l.product_name IS NOT DISTINCT FROM s.product_name
     AND l.product_brand IS NOT DISTINCT FROM s.product_brand
     AND l.product_category IS NOT DISTINCT FROM s.product_category
     AND l.product_price IS NOT DISTINCT FROM s.product_price
     AND l.product_quantity IS NOT DISTINCT FROM s.product_quantity
     AND l.total_amount IS NOT DISTINCT FROM s.total_amount
     AND l.currency IS NOT DISTINCT FROM s.currency
     AND l.payment_method IS NOT DISTINCT FROM s.payment_method
     AND l.customer_id IS NOT DISTINCT FROM s.customer_id
     AND l.transaction_date IS NOT DISTINCT FROM timezone('UTC', s.transaction_date)
    THEN 'unchanged' ELSE 'updated' END AS action
  FROM latest l LEFT JOIN stored_transactions s ON l.transaction_id = s.transaction_id
), a AS (SELECT * FROM (VALUES ('inserted'), ('updated'), ('unchanged')) v(action))
SELECT a.action, COUNT(j.action) AS rows FROM a LEFT JOIN j ON a.action = j.action GROUP BY a.action""")


def _upsert_totals(stored: str, batch: str, key: list[str]) -> str:
    match = " AND ".join(f"b.{k} = s.{k}" for k in key)
    return f"""
b AS ({batch})
SELECT s.* FROM {stored} s WHERE NOT EXISTS (SELECT 1 FROM b WHERE {match})
UNION ALL SELECT * FROM b"""


UPSERT_SALES_BY_CATEGORY_SQL = with_decoded(
    _upsert_totals("stored_category_totals", by_category_sql("decoded"), ["transaction_date", "category"])
)
UPSERT_SALES_BY_MONTH_SQL = with_decoded(
    _upsert_totals("stored_month_totals", by_month_sql("decoded"), ["year", "month"])
)
UPSERT_SALES_BY_DAY_SQL = with_decoded(
    _upsert_totals("stored_day_totals", by_day_sql("decoded"), ["transaction_date"])
)

MONTH_TOTALS_DRIFT_SQL = with_decoded(f"""
c AS ({by_month_sql("decoded")})
SELECT COALESCE(s.year, c.year) AS year, COALESCE(s.month, c.month) AS month,
       s.total_sales AS stored_total, c.total_sales AS computed_total
FROM stored_month_totals s FULL OUTER JOIN c ON s.year = c.year AND s.month = c.month
WHERE s.total_sales IS NULL OR c.total_sales IS NULL
   OR abs(s.total_sales - c.total_sales) >= 0.005""")

CATEGORY_TOTALS_DRIFT_SQL = with_decoded(f"""
c AS ({by_category_sql("decoded")})
SELECT COALESCE(s.transaction_date, c.transaction_date) AS transaction_date,
       COALESCE(s.category, c.category) AS category,
       s.total_sales AS stored_total, c.total_sales AS computed_total
FROM stored_category_totals s FULL OUTER JOIN c
  ON s.transaction_date = c.transaction_date AND s.category = c.category
WHERE s.total_sales IS NULL OR c.total_sales IS NULL
   OR abs(s.total_sales - c.total_sales) >= 0.005""")

QUARANTINE_SUMMARY_SQL = with_decoded("""
q AS (SELECT DISTINCT ON (seq) seq, reason FROM classified WHERE reason IS NOT NULL ORDER BY seq)
SELECT reason, COUNT(*) AS messages FROM q GROUP BY reason""")

TRANSACTION_HISTORY_SQL = with_decoded("""
arrived AS (SELECT DISTINCT seq, timezone('UTC', log_time) AS log_time FROM sale_messages),
rows AS (SELECT d.*, a.log_time, hash(product_id, product_name, product_brand, product_category, product_price,
                product_quantity, total_amount, currency, payment_method, customer_id, transaction_date) AS contents
         FROM decoded d JOIN arrived a USING (seq)),
versions AS (SELECT * FROM rows
  QUALIFY contents IS DISTINCT FROM lag(contents) OVER (PARTITION BY transaction_id ORDER BY seq))
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS version, product_id, product_name, product_brand,
  product_category, product_price, product_quantity, total_amount, currency, payment_method, customer_id,
  transaction_date, seq AS first_seq, log_time AS valid_from, lead(log_time) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY transaction_id ORDER BY seq)""")

MONTH_CLOSE_CHANGES_SQL = with_decoded(f"""
arrived AS (SELECT DISTINCT seq, timezone('UTC', log_time) AS log_time FROM sale_messages),
rows AS (SELECT seq, transaction_id, log_time, date_trunc('month', transaction_date) AS dated, {CENTS_SQL} AS cents
         FROM decoded JOIN arrived USING (seq)),
months AS (SELECT DISTINCT dated AS closed FROM rows),
before AS (SELECT closed, transaction_id, arg_max(dated, seq) AS dated, arg_max(cents, seq) AS cents
           FROM months JOIN rows ON log_time < closed + INTERVAL 1 MONTH GROUP BY ALL),
now AS (SELECT transaction_id, arg_max(dated, seq) AS closed, arg_max(cents, seq) AS cents FROM rows GROUP BY ALL),
sides AS (
  SELECT closed, cents AS closing, 0 AS late, 0 AS latest FROM before WHERE dated = closed
  UNION ALL SELECT closed, 0, CASE WHEN NOT EXISTS (SELECT 1 FROM before b
      WHERE b.closed = now.closed AND b.transaction_id = now.transaction_id) THEN cents ELSE 0 END, cents FROM now)
SELECT CAST(year(closed) AS INTEGER) AS year, CAST(month(closed) AS INTEGER) AS month,
  CAST(SUM(closing) AS DOUBLE) AS closing_total, CAST(SUM(late) AS DOUBLE) AS late_sales,
  CAST(SUM(latest) - SUM(closing) - SUM(late) AS DOUBLE) AS corrections, CAST(SUM(latest) AS DOUBLE) AS current_total
FROM sides GROUP BY closed""")

CUSTOMER_COHORTS_SQL = with_decoded(f"""
sales AS (SELECT customer_id, date_trunc('month', transaction_date) AS month, {CENTS_SQL} AS cents
          FROM latest WHERE customer_id IS NOT NULL),
firsts AS (SELECT customer_id, MIN(month) AS cohort FROM sales GROUP BY customer_id)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
  COUNT(DISTINCT customer_id) AS customers, CAST(SUM(cents) AS DOUBLE) AS total_sales
FROM sales JOIN firsts USING (customer_id) GROUP BY 1, 2""")

# Statement per batch job name.
PAYLOAD_FIELD_DRIFT_SQL = """
WITH m AS (SELECT DISTINCT seq, CAST(log_time AS DATE) AS arrival_date, msg_value AS v FROM sale_messages
           WHERE CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END),
f AS (SELECT seq, arrival_date, v, unnest(json_keys(v)) AS field FROM m),
t AS (SELECT DISTINCT seq, arrival_date, field, json_type(v, '$."' || field || '"') AS j FROM f),
c AS (SELECT arrival_date, field, CASE j WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
             WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type, seq FROM t)
SELECT arrival_date, field, type, COUNT(*) AS messages,
       field IN ('transactionId', 'productId', 'productName', 'productBrand', 'productCategory', 'productPrice',
                 'productQuantity', 'totalAmount', 'currency', 'paymentMethod', 'customerId', 'transactionDate') AS known,
       arrival_date = MIN(arrival_date) OVER (PARTITION BY field, type) AS is_new
FROM c GROUP BY arrival_date, field, type"""

MONTHLY_PRODUCT_REPORT_SQL = with_decoded(f"""
s AS (SELECT product_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, COUNT(*) AS sales,
             COUNT(*) FILTER (total_amount < 0) AS refunds, CAST(SUM({CENTS_SQL}) AS DOUBLE) AS total_sales
      FROM latest GROUP BY 1, 2)
SELECT s.month, s.product_id, c.product_name, c.product_category AS category, c.product_brand AS brand,
       s.sales, s.refunds, s.total_sales,
       CASE WHEN c.product_id IS NOT NULL
            THEN rank() OVER (PARTITION BY s.month, c.product_category ORDER BY s.total_sales DESC) END AS category_rank,
       p.total_sales AS previous_total
FROM s LEFT JOIN product_catalogue c USING (product_id)
LEFT JOIN s p ON p.product_id = s.product_id AND p.month = s.month - INTERVAL 1 MONTH""")

_READABLE = "strftime(make_timestamp((x - ((x % 1000) + 1000) % 1000) * 1000), '%Y-%m-%dT%H:%M:%S')"

REINDEX_CHANGES_SQL = with_decoded(f"""
n AS (SELECT transaction_id AS doc_id, CAST({DOC_OBJECT_SQL} AS VARCHAR) AS doc FROM latest),
old AS (SELECT doc_id, doc_version, COALESCE(json_valid(doc) AND json_type(doc, '$.transactionDate') IN ('UBIGINT', 'BIGINT'), FALSE) AS held
        FROM search_docs),
live AS (SELECT n.doc_id, COALESCE(old.doc_version, 0) + 1 AS doc_version, COALESCE(held, FALSE) AS held, n.doc,
                CAST(n.doc ->> '$.transactionDate' AS BIGINT) AS x
         FROM n LEFT JOIN old USING (doc_id))
SELECT doc_id, CASE WHEN held THEN 'replaced' ELSE 'added' END AS action, doc_version,
       CAST(json_merge_patch(doc, json_object('transactionDate', {_READABLE})) AS VARCHAR) AS doc
FROM live""")


# The same rules once more, over rejected payloads written anew with the known names only.
REPLAY_QUARANTINE_SQL = with_decoded(f"""
objects AS (
  SELECT DISTINCT seq, msg_key, msg_value, json_keys(msg_value) AS names FROM classified
  WHERE reason IS NOT NULL AND CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END
),
fields AS (
  SELECT seq, msg_key, name, CASE WHEN list_contains(names, name) THEN name
    ELSE list_filter(names, lambda x: lower(x) = lower(name))[-1] END AS sent, msg_value
  FROM objects, (SELECT unnest({JSON_NAMES}) AS name)
),
sent_values AS (
  SELECT seq, msg_key, name, CASE WHEN sent IS NOT NULL THEN json_extract(msg_value, '$."' || sent || '"') END AS sent FROM fields
),
repaired AS (
  SELECT seq, msg_key, '{{' || string_agg('"' || name || '":' || CASE
      WHEN name = 'transactionId' AND coalesce(CAST(sent AS VARCHAR), 'null') = 'null' THEN coalesce(CAST(to_json(msg_key) AS VARCHAR), 'null')
      ELSE coalesce(CAST(sent AS VARCHAR), 'null') END, ',') || '}}' AS msg_value
  FROM sent_values GROUP BY seq, msg_key
),
rescued AS (WITH {CLASSIFIED_MESSAGES_SQL.replace("FROM sale_messages", "FROM repaired")} SELECT * FROM decoded)
SELECT *, seq = (SELECT max(seq) FROM (SELECT transaction_id, seq FROM decoded UNION ALL SELECT transaction_id, seq FROM rescued) a
                 WHERE a.transaction_id = rescued.transaction_id) AS is_latest
FROM rescued""")

BATCH_SQL = {
    "decode_transactions": DECODE_TRANSACTIONS_SQL,
    "quarantine_messages": QUARANTINE_MESSAGES_SQL,
    "latest_transactions": LATEST_TRANSACTIONS_SQL,
    "sales_by_category": SALES_BY_CATEGORY_SQL,
    "sales_by_month": SALES_BY_MONTH_SQL,
    "sales_by_day": SALES_BY_DAY_SQL,
    "sales_by_day_category": SALES_BY_DAY_CATEGORY_SQL,
    "running_totals": RUNNING_TOTALS_SQL,
    "repeated_transaction_ids": REPEATED_TRANSACTION_IDS_SQL,
    "compact_topic": COMPACT_TOPIC_SQL,
    "startup_reindex": STARTUP_REINDEX_SQL,
    "encode_documents": ENCODE_DOCUMENTS_SQL,
    "index_documents_merge": INDEX_DOCUMENTS_MERGE_SQL,
    "index_table_drift": INDEX_TABLE_DRIFT_SQL,
    "publish_transactions": PUBLISH_TRANSACTIONS_SQL,
    "batch_backfill": BATCH_BACKFILL_SQL,
    "rebuild_totals_from_table": REBUILD_TOTALS_FROM_TABLE_SQL,
    "totals_table_drift": TOTALS_TABLE_DRIFT_SQL,
    "reconciled_sales_by_category": RECONCILED_SALES_BY_CATEGORY_SQL,
    "reconciled_sales_by_month": RECONCILED_SALES_BY_MONTH_SQL,
    "reconciled_sales_by_day": RECONCILED_SALES_BY_DAY_SQL,
    "reconciled_sales_by_day_category": RECONCILED_SALES_BY_DAY_CATEGORY_SQL,
    "grain_totals_check": GRAIN_TOTALS_CHECK_SQL,
    "upsert_transactions": UPSERT_TRANSACTIONS_SQL,
    "upsert_change_summary": UPSERT_CHANGE_SUMMARY_SQL,
    "upsert_sales_by_category": UPSERT_SALES_BY_CATEGORY_SQL,
    "upsert_sales_by_month": UPSERT_SALES_BY_MONTH_SQL,
    "upsert_sales_by_day": UPSERT_SALES_BY_DAY_SQL,
    "month_totals_drift": MONTH_TOTALS_DRIFT_SQL,
    "category_totals_drift": CATEGORY_TOTALS_DRIFT_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "transaction_history": TRANSACTION_HISTORY_SQL,
    "month_close_changes": MONTH_CLOSE_CHANGES_SQL,
    "customer_cohorts": CUSTOMER_COHORTS_SQL,
    "replay_quarantine": REPLAY_QUARANTINE_SQL,
    "payload_field_drift": PAYLOAD_FIELD_DRIFT_SQL,
    "monthly_product_report": MONTHLY_PRODUCT_REPORT_SQL,
    "reindex_changes": REINDEX_CHANGES_SQL,
}
