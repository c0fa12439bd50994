"""Write-once storage for results that a later step or run reads back.

Nothing here overwrites or deletes: every write goes to a new folder, and a commit table
(``<root>/_commits``) records which folder holds which version, appended only after the
data is complete. Readers follow the commit table, so an attempt that died half-way is
never read, and a retried attempt simply commits another folder.

* :class:`SnapshotStore` keeps numbered versions of one table (an archive, a clean view);
  a run reads the latest committed version as its base and commits the next one.
* :class:`IngestState` names the folders of an ingest job and lets its data last between runs.
* :class:`Releases` keeps sets of tables that readers get together or not at all.
* :class:`Exports` keeps one dataset in a file format of its own, such as CSV, and names the newest.
* :class:`BatchOutputs` keeps one output per micro-batch of a stream; a replayed
  micro-batch commits a new folder and readers take one committed folder per micro-batch.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.session import new_run_dir
from postflow.sources.files import read_csv_log

COMMITS_SCHEMA = "key bigint, path string, committed_ns bigint"


def _missing(e: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e)


class _CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = f"{self.root}/_commits"

    def _save(self, df: DataFrame, key: int) -> str:
        path = f"{self.root}/{key}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def _record(self, key: int, path: str) -> None:
        row = [(int(key), path, time.time_ns())]
        self.spark.createDataFrame(row, COMMITS_SCHEMA).write.mode("append").parquet(self.commits)

    def _write(self, df: DataFrame, key: int) -> str:
        path = self._save(df, key)
        self._record(key, path)
        return path

    def _record_next(self, path: str) -> None:
        self._record(max(self._paths(), default=0) + 1, path)

    def _paths(self) -> dict[int, str]:
        """The latest committed folder of every key (a small table: one row per commit)."""
        try:
            log = self.spark.read.schema(COMMITS_SCHEMA).parquet(self.commits)
            rows = log.groupBy("key").agg(F.max_by("path", "committed_ns").alias("path")).collect()
        except AnalysisException as e:
            if _missing(e):
                return {}
            raise
        return {r["key"]: r["path"] for r in rows}


class SnapshotStore(_CommitLog):
    def latest_version(self) -> int | None:
        """The greatest committed version, or None before the first commit."""
        paths = self._paths()
        return max(paths) if paths else None

    def latest_path(self) -> str | None:
        """The folder of the latest committed version, or None before the first commit."""
        paths = self._paths()
        return paths[max(paths)] if paths else None

    def read(self, schema: StructType, version: int | None = None) -> DataFrame:
        """A committed version (the latest by default); an empty frame before any."""
        paths = self._paths()
        v = (max(paths) if paths else None) if version is None else version
        if v is None or v not in paths:
            if version is not None and paths:
                raise KeyError(f"version {version} is not committed under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(paths[v])

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` in a new folder, then record the commit; returns the
        stored data."""
        path = self._write(df, version)
        return self.spark.read.schema(df.schema).parquet(path)

    def commit_next(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once as the version after the latest and return the stored data. An
        empty ``df`` is not committed: the latest version stays and is returned."""
        path = self._save(df, key := (self.latest_version() or 0) + 1)
        written = self.spark.read.schema(df.schema).parquet(path)
        if written.isEmpty():
            return self.read(df.schema)
        self._record(key, path)
        return written


class Releases(_CommitLog):
    """Numbered releases, each a folder with one table per dataset. The root folder is the name
    that readers use: it always gives the newest complete release."""

    def begin(self) -> str:
        """The folder of a new release, which no reader sees before :meth:`publish`."""
        return f"{self.root}/{uuid.uuid4().hex}"

    def add(self, release: str, dataset: str, rows: DataFrame) -> DataFrame:
        """Write one dataset of a release and return it as stored."""
        rows.write.mode("errorifexists").parquet(f"{release}/{dataset}")
        return self.spark.read.schema(rows.schema).parquet(f"{release}/{dataset}")

    def publish(self, release: str) -> None:
        """Make a finished release the newest."""
        self._record_next(release)

    def read(self, dataset: str) -> DataFrame:
        """One dataset of the newest complete release."""
        paths = self._paths()
        if not paths:
            raise FileNotFoundError(f"no release is complete under {self.root}")
        return self.spark.read.parquet(f"{paths[max(paths)]}/{dataset}")


class Exports(_CommitLog):
    """One dataset exported again and again, each export replacing the one before."""

    def replace(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill a new folder, then make it the newest export; returns the folder."""
        path = f"{self.root}/{uuid.uuid4().hex}"
        write(path)
        self._record_next(path)
        return path

    def newest(self) -> str | None:
        """The folder of the newest complete export, or None before the first."""
        paths = self._paths()
        return paths[max(paths)] if paths else None


class IngestState:
    """Where one ingest job keeps its data.

    ``run`` is a new folder for what belongs to this run alone, such as quarantined records.
    ``kept`` holds the archive, logs and marks. With a ``state_dir`` these last: each run reads
    what earlier runs with the same folder stored and adds to it. Without one, ``kept`` is the
    run's own folder and the run starts from nothing.
    """

    def __init__(self, spark: SparkSession, job: str, state_dir: str | None = None):
        self.spark = spark
        self.run = new_run_dir(spark, job)
        self.kept = f"{state_dir.rstrip('/')}/{job}" if state_dir else self.run
        self.archive = SnapshotStore(spark, self.kept + "/snapshot")

    def logged(self, name: str, schema: str) -> DataFrame:
        """The rows of a CSV log in ``kept``; none before its first run."""
        try:
            return read_csv_log(self.spark, f"{self.kept}/{name}", schema)
        except AnalysisException as e:
            if _missing(e):
                return self.spark.createDataFrame([], schema)
            raise


class BatchOutputs(_CommitLog):
    def write(self, df: DataFrame, batch_id: int) -> None:
        self._write(df, batch_id)

    def read(self, schema: StructType | str, before: int | None = None) -> DataFrame:
        """One committed output per micro-batch (those below ``before`` if given), with
        the micro-batch id as ``_mb``; an empty frame when there are none."""
        paths = {k: p for k, p in self._paths().items() if before is None or k < before}
        if not paths:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("_mb", F.lit(None).cast("bigint"))
        # One scan over all folders; a file's folder names its micro-batch.
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)-[0-9a-f]{32}/[^/]*$", 1)
        return self.spark.read.schema(schema).parquet(*paths.values()).withColumn("_mb", number.cast("bigint"))
