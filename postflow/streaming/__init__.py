"""Structured Streaming jobs over landed tables.

Each job reads a landed table as a file stream, checkpoints its progress (and any
dedup state) below ``spark.checkpoint.dir``, and runs with ``availableNow`` so one call
processes everything landed so far; calling it again with the same ``run_dir`` resumes
where the last call stopped. Each micro-batch writes its output to a new folder and then
records it in a commit table; a replayed micro-batch commits another folder and readers
take one committed output per micro-batch, so nothing is overwritten or deleted.
"""
