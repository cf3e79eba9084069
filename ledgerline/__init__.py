"""ledgerline: sales-transaction stream analytics on Apache Spark.

Decodes JSON sale messages into typed transactions, keeps the latest version of
each transaction, maintains running sales totals by category, month and day,
upserts the results into keyed tables and exports search documents, in batch
and with Structured Streaming.
"""

__version__ = "0.1.0"
