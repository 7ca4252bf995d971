"""Single-call entry points for running each job and report on a directory of exported tables.

Each function takes a SparkSession and a directory of ``<table>.parquet`` files, and returns a
DataFrame. The input directory is never modified: writes go to a new, isolated store under
``spark.checkpoint.dir``. Use these functions for trial runs and ad hoc analysis. Scheduled
workloads should use one persistent store through :mod:`rollbook.jobs` or the CLI.
"""
