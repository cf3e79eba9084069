"""Keyed tables stored as versioned Parquet folders.

``changes/version=N`` holds the rows that write N replaced or added, and
``whole/version=N`` all rows of the table after write N. Readers take the newest
whole table and put the changes since then over it, so a write costs what it
changes and not what the table holds. Every ``compact_every`` writes the two are
made one whole table again.

A one-row marker under ``commits`` follows the data, so a write that died
half-way is never seen. Replaying a streaming micro-batch writes the same rows
to the same version again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.latest import keep_latest

#: Documents and rows of one table are much alike, which this codec turns into far smaller files.
COMPRESSION = "zstd"

_MARKER = re.compile(r"/commits/kind=(changes|whole)/version=(\d+)/")
_MISSING = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this module wrote, on whichever file system Spark finds it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class KeyedTable:
    """A keyed table in ``path`` with a fixed schema and key.

    ``counter`` names a column that is added up over the writes of a key instead
    of replaced. With ``keep_versions`` set, what this object wrote before that
    many whole tables ago is deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        key: list[str],
        keep_versions: int | None = None,
        compact_every: int | None = None,
        counter: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.keep_versions = keep_versions
        self.compact_every = compact_every
        self.counter = counter
        self._written: set[tuple[str, int]] = set()

    def _commits(self) -> set[tuple[str, int]]:
        """Kind and version of every committed write, from the markers' names (no Spark job)."""
        try:
            files = self.spark.read.parquet(f"{self.path}/commits").inputFiles()
        except Exception as err:  # a missing folder is an empty table
            if any(reason in str(err) for reason in _MISSING):
                return set()
            raise
        found = (_MARKER.search(f) for f in files)
        return {(m.group(1), int(m.group(2))) for m in found if m}

    def committed_versions(self) -> list[int]:
        """All committed versions, ascending; empty when the table does not exist."""
        return sorted({version for _, version in self._commits()})

    def committed_version(self) -> int | None:
        """The highest committed version, or None."""
        return max(self.committed_versions(), default=None)

    def create_if_missing(self, initial: DataFrame | None = None) -> int:
        """Create the table (version 0) from ``initial`` rows, or empty. Returns its version."""
        version = self.committed_version()
        if version is not None:
            return version
        rows = initial if initial is not None else self.spark.createDataFrame([], self.schema)
        self.write_version(rows, 0)
        return 0

    def read(self, version: int | None = None) -> DataFrame:
        """The table at ``version`` (default: the latest committed one)."""
        commits = self._commits()
        if version is None:
            version = max((v for _, v in commits), default=0)
        return self._rows(commits, version, version)

    def _rows(self, commits: set[tuple[str, int]], version: int, whole_up_to: int) -> DataFrame:
        """The table at ``version``, from a whole table no newer than ``whole_up_to``."""
        base = max((v for kind, v in commits if kind == "whole" and v <= whole_up_to), default=-1)
        if base < 0:
            whole = self.spark.createDataFrame([], self.schema)
        else:
            whole = self.spark.read.schema(self.schema).parquet(f"{self.path}/whole/version={base}")
        since = sorted(v for kind, v in commits if kind == "changes" and base < v <= version)
        if not since:
            return whole
        folder = f"{self.path}/changes"
        changes = (
            self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("version", T.LongType())]))
            .option("basePath", folder)
            .parquet(*[f"{folder}/version={v}" for v in since])
        )
        merged = whole.withColumn("version", F.lit(base).cast("long")).unionByName(changes)
        # A key is in few of these writes, so rows are sorted once, after the shuffle, not before it too.
        # A window, unlike an aggregate of whole rows, leaves columns that nobody reads in the files.
        merged = merged.repartition(*self.key)
        if self.counter:
            merged = merged.withColumn(self.counter, F.sum(self.counter).over(Window.partitionBy(*self.key)))
        return keep_latest(merged, self.key, "version").select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        files = rows.select(*self.schema.fieldNames()).write.mode("overwrite").option("compression", COMPRESSION)
        files.parquet(f"{self.path}/{kind}/version={version}")
        marker = self.spark.range(1).select(F.lit(True).alias("committed"))
        marker.write.mode("overwrite").parquet(f"{self.path}/commits/kind={kind}/version={version}")
        self._written.add((kind, version))

    def write_version(self, rows: DataFrame, version: int) -> None:
        """Write the whole table as ``version``."""
        self._write(rows, "whole", version)
        if self.keep_versions:
            self._remove_old_versions(self.keep_versions)

    def _remove_old_versions(self, keep: int) -> None:
        """Delete what this object wrote before the newest ``keep`` whole tables (marker first)."""
        oldest = sorted(v for kind, v in self._written if kind == "whole")[-keep:][0]
        for kind, version in sorted(w for w in self._written if w[1] < oldest):
            _delete_folder(self.spark, f"{self.path}/commits/kind={kind}/version={version}")
            _delete_folder(self.spark, f"{self.path}/{kind}/version={version}")
            self._written.remove((kind, version))

    def base_for(self, version: int) -> DataFrame:
        """The table a write of ``version`` starts from: the latest committed before it."""
        return self.read(version - 1)

    def merge(self, batch: DataFrame, version: int) -> None:
        """Replace or add the keys of ``batch`` (one row per key) as write ``version``."""
        self._write(batch, "changes", version)
        if self.compact_every and version % self.compact_every == 0:
            self.write_version(self._rows(self._commits(), version, version - 1), version)


def start_version(spark: SparkSession, checkpoint: str, tables: list[KeyedTable]) -> int:
    """The table version a streaming query's micro-batch 0 builds on.

    Recorded in the query's checkpoint folder the first time the query
    starts: the highest version any of ``tables`` has then. Restarts with the
    same checkpoint read it back, so micro-batch N always writes version
    ``start + N + 1``; a new checkpoint continues after whatever the tables
    hold instead of colliding with an earlier run's versions.
    """
    marker = f"{checkpoint.rstrip('/')}/table_versions"
    try:
        row = spark.read.schema("start long").json(marker).first()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        row = None
    if row is not None:
        return row["start"]
    start = max([t.committed_version() or 0 for t in tables] or [0])
    spark.createDataFrame([(start,)], "start long").coalesce(1).write.mode("overwrite").json(marker)
    return start
