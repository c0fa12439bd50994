"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one ``<table>.parquet`` per landed table. Jobs that write
(snapshots, logs, exports, stream checkpoints) do so below ``spark.checkpoint.dir``.
"""
