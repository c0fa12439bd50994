"""Composed pipelines as pure DataFrame plans: landed tables in, result tables out.

Jobs in :mod:`postflow.jobs` read the tables, call these plans and write what a run must
keep (snapshots, logs, exports, quarantine).
"""
