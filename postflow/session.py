"""Session settings, table access and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Every date and time in this library is UTC; fix the session zone accordingly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def expect_long_rows(spark: SparkSession) -> None:
    """Let Parquet writers look at their memory every few rows. By default 100 to 10,000 rows pass
    between two looks, and as many posts with a long thread each are more than a task can hold."""
    spark.conf.set("parquet.page.size.row.check.min", "1")
    spark.conf.set("parquet.page.size.row.check.max", "4")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Snapshots, stream checkpoints and logs written by jobs live below it, so every
    executor and a restarted driver can reach them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write snapshots or checkpoints "
            "need a shared folder; set it on the session or call "
            "spark.sparkContext.setCheckpointDir(...)"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    return f"{work_root(spark)}/postflow/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back: later steps
    start from files that outlive any executor, and the planner knows their real size."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
