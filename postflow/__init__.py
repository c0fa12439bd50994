"""postflow: news and social-media ingest, a street gazetteer and data-quality reports on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters into the scans, prune columns and plan the
shuffles. Jobs in :mod:`postflow.jobs` take ``(spark, tables_dir)`` and return a DataFrame.
"""

__version__ = "0.1.0"
