"""Session settings and shared working folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Calendar buckets (day, month) and timestamp text are defined in UTC; the
    date columns are computed without the session zone, but displayed and
    written timestamps still follow it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or streaming checkpoints put them
    under this folder, which every executor can reach. It is read from the
    session; nothing here invents a machine-local folder.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running this job"
        )
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder for one run."""
    return f"{shared_folder(spark)}/ledgerline-{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run a block with one session setting changed. Plan and finish in it whatever needs the setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return the reloaded frame.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed blocks.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(spark))
    return df.checkpoint(eager=True)
