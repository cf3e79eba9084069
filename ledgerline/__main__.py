"""Command line: run one batch job, or start the streaming sales job.

    python -m ledgerline job sales_by_day /data/sales --output /out/sales_by_day
    python -m ledgerline job repeated_transaction_ids /data/sales --show 20
    python -m ledgerline stream --source /landing/sales --targets /tables/sales \\
        --checkpoints /checkpoints/sales [--tables /data/sales] [--once] [--fail]
    python -m ledgerline stream --kafka broker:9092 --database jdbc:postgresql://db/sales \\
        --search search:9200 --targets /tables/sales --checkpoints /checkpoints/sales

Runs on the session ``spark-submit`` (or the environment) provides; the
session must name a shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import batch
from .sources import jdbc
from .sources.search import SearchEngine
from .sources.tables import read_table
from .streaming import pipeline

STORED_TABLES = {
    "transactions": "stored_transactions",
    "sales_by_category": "stored_category_totals",
    "sales_by_month": "stored_month_totals",
    "sales_by_day": "stored_day_totals",
    "transactions_index": "search_docs",
}


def batch_jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job of :mod:`ledgerline.plans.batch`."""
    jobs = {}
    for name, fn in inspect.getmembers(batch, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != batch.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one batch job over a tables folder")
    job.add_argument("name", choices=sorted(batch_jobs()))
    job.add_argument("tables_dir")
    job.add_argument("--output", help="write the result here as Parquet")
    job.add_argument("--show", type=int, default=0, help="print this many rows")
    stream = sub.add_parser("stream", help="start the streaming sales job")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="landing folder of message dump files")
    source.add_argument("--kafka", help="bootstrap servers of the live topic")
    stream.add_argument("--topic", default="sales_topic")
    stream.add_argument("--targets", required=True, help="folder of the tables and indexes kept in files")
    stream.add_argument("--database", help="JDBC URL of the database that takes the tables")
    stream.add_argument("--search", help="host:port of the search engine that takes the indexes")
    stream.add_argument("--checkpoints", required=True)
    stream.add_argument("--tables", help="folder with the tables an earlier run left, to seed the targets")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    stream.add_argument("--console", action="store_true", help="also print decoded transactions")
    stream.add_argument("--fail", action="store_true", help="stop at a rejected message instead of quarantining it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerline-{args.command}").getOrCreate()
    if args.command == "job":
        result = batch_jobs()[args.name](spark, args.tables_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        if args.show:
            result.show(args.show, truncate=False)
        if not args.output and not args.show:
            print(result.count())
        return

    stored = None
    if args.tables:
        stored = {name: read_table(spark, args.tables, table) for name, table in STORED_TABLES.items()}
    if args.kafka:
        messages = pipeline.read_kafka_messages(spark, args.kafka, args.topic)
    else:
        messages = pipeline.read_message_files(spark, args.source)
    queries = pipeline.start_sales_job(
        spark,
        messages,
        pipeline.Targets(
            spark,
            args.targets,
            database=args.database and jdbc.Database(args.database, jdbc.statement_runner(spark, args.database, {})),
            search=args.search and SearchEngine(spark, args.search),
        ),
        args.checkpoints,
        stored=stored,
        dedupe=not args.kafka,
        trigger=None if args.once else pipeline.CHECKPOINT_INTERVAL,
        console=args.console,
        on_error="fail" if args.fail else "quarantine",
    )
    for query in queries:
        query.awaitTermination()


if __name__ == "__main__":
    main()
