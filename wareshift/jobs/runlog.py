"""Jobs over the step log of earlier migration runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wareshift.operators import runlog as rl
from wareshift.operators.config import config_scan
from wareshift.session import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log")


def run_status_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest recorded state of every table's every step across all runs, whatever order log rows arrived in."""
    return rl.run_status_latest(_log(spark, root))


def run_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every failed step once (retried writes collapse), with its message and earliest log time."""
    return rl.run_failures(_log(spark, root))


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Seconds each step of each table took in each run, from its first STARTED row to its first outcome."""
    return rl.run_durations(_log(spark, root))


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Mapped tables not fully loaded in their latest run, with the step to restart each from (see ``plans.migrate.resume_stopped``)."""
    return rl.resume_after_stop(_log(spark, root), config_scan(read_table(spark, root, "table_map")))


# --- DuckDB statements of what the jobs above return --------------------------

RUN_STATUS_LATEST_SQL = """
SELECT source_database, source_table, step, status, run_id, logged_at FROM (
  SELECT upper(trim(source_database)) AS source_database, upper(trim(source_table)) AS source_table, step,
         upper(trim(status)) AS status, run_id, logged_at,
         row_number() OVER (PARTITION BY upper(trim(source_database)), upper(trim(source_table)), step
                            ORDER BY run_id DESC, logged_at DESC,
                                     CASE WHEN upper(trim(status)) IN ('OK', 'FAILED') THEN 1 ELSE 0 END DESC,
                                     log_id DESC) AS rn
  FROM run_log) WHERE rn = 1
"""

RUN_FAILURES_SQL = """
SELECT run_id, source_database, source_table, step, message, min(logged_at) AS logged_at
FROM run_log WHERE upper(trim(status)) = 'FAILED'
GROUP BY run_id, source_database, source_table, step, message
"""

RUN_DURATIONS_SQL = """
SELECT run_id, source_database, source_table, step,
       CASE WHEN bool_or(upper(trim(status)) = 'FAILED') THEN 'FAILED' ELSE 'OK' END AS status,
       epoch_us(min(logged_at) FILTER (WHERE upper(trim(status)) IN ('OK', 'FAILED'))
                - min(logged_at) FILTER (WHERE upper(trim(status)) = 'STARTED')) / 1000000.0 AS seconds
FROM run_log GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (WHERE upper(trim(status)) = 'STARTED') > 0
   AND count(*) FILTER (WHERE upper(trim(status)) IN ('OK', 'FAILED')) > 0
"""

RESUME_AFTER_STOP_SQL = """
WITH tables AS (
  SELECT DISTINCT upper(trim(source_database)) AS source_database, upper(trim(source_table)) AS source_table
  FROM table_map
),
log AS (
  SELECT upper(trim(source_database)) AS source_database, upper(trim(source_table)) AS source_table, run_id,
         lower(trim(step)) AS step, upper(trim(status)) = 'OK' AS ok
  FROM run_log
),
latest AS (SELECT source_database, source_table, max(run_id) AS last_run_id FROM log GROUP BY 1, 2),
done AS (
  SELECT l.source_database, l.source_table, l.last_run_id,
         coalesce(bool_or(g.ok AND g.step = 'describe'), false) AS d1,
         coalesce(bool_or(g.ok AND g.step = 'export'), false) AS d2,
         coalesce(bool_or(g.ok AND g.step = 'stage'), false) AS d3,
         coalesce(bool_or(g.ok AND g.step = 'create'), false) AS d4,
         coalesce(bool_or(g.ok AND g.step = 'load'), false) AS d5
  FROM latest l JOIN log g USING (source_database, source_table)
  WHERE g.run_id = l.last_run_id
  GROUP BY 1, 2, 3
)
SELECT t.source_database, t.source_table, d.last_run_id,
       CASE WHEN d.last_run_id IS NULL THEN 'describe'
            WHEN d.d5 THEN NULL
            WHEN NOT d.d1 THEN 'describe' WHEN NOT d.d2 THEN 'export' WHEN NOT d.d3 THEN 'stage'
            WHEN NOT d.d4 THEN 'create' ELSE 'load' END AS resume_step
FROM tables t LEFT JOIN done d USING (source_database, source_table)
WHERE d.last_run_id IS NULL OR NOT d.d5
"""


def run_count_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose load row count differs from the export row count of the same table."""
    return rl.run_count_mismatches(_log(spark, root))


RUN_COUNT_MISMATCHES_SQL = """
SELECT run_id, source_database, source_table, exported_rows, loaded_rows FROM (
  SELECT run_id, upper(trim(source_database)) AS source_database, upper(trim(source_table)) AS source_table,
         max(row_count) FILTER (WHERE lower(trim(step)) = 'export') AS exported_rows,
         max(row_count) FILTER (WHERE lower(trim(step)) = 'load') AS loaded_rows,
         bool_or(lower(trim(step)) = 'export') AS exported
  FROM run_log
  WHERE upper(trim(status)) = 'OK' AND lower(trim(step)) IN ('export', 'load')
  GROUP BY 1, 2, 3)
WHERE exported AND (loaded_rows IS NULL OR exported_rows IS NULL OR exported_rows <> loaded_rows)
"""
