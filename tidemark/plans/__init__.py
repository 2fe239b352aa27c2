"""End-to-end jobs. Each public job is a function ``(spark, tables_dir)`` that
reads the raw tables stored as ``<tables_dir>/<name>.parquet`` and returns a
DataFrame; jobs that write files put them under the session's shared folder
(``spark.checkpoint.dir``)."""
