"""Ready-made jobs over a folder of source-warehouse snapshots.

Every job takes ``(spark, root)``: ``root`` is a folder holding the
migration's inputs as Parquet tables (``table_map``, ``catalog_columns``,
``catalog_indices``, ``staged_records``, ``run_log`` and the source tables
themselves, such as ``ledger_entries``). Keyword parameters name the table or
column a job works on; their defaults are the tables of the bundled
finance/payments migration. Jobs return DataFrames; jobs with side effects
(exports, loads, logs) write only under the session's work folder
(``spark.checkpoint.dir``).
"""
