"""wareshift: config-driven, full-refresh table migration on Spark.

A mapping table names each source table and its target; the source's data
dictionary (column and index catalogs) gives each table's columns and types.
From those two inputs the library describes tables, derives export and target
schemas, exports rows as size-capped quoted CSV, stages the files, recreates
target tables and bulk-loads them, and profiles, reconciles and audits every
step, all as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
