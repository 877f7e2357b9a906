"""Jobs over the mapping table and the source catalog (planning a migration)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wareshift.operators import catalog as cat
from wareshift.operators import config as cfg
from wareshift.operators import schema as sch
from wareshift.session import read_table

DEFAULT_TABLE = "LEDGER_ENTRIES"
DEFAULT_FILTER_DATABASE = "finance"
DEFAULT_FILTER_TABLE = "ledger_entries"
DEFAULT_STAGE_ROOT = "stage"


def _config(spark: SparkSession, root: str) -> DataFrame:
    return cfg.config_scan(read_table(spark, root, "table_map"))


def _columns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_columns")


def _indices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_indices")


def config_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every mapping row with its first five fields named by position (later columns dropped, values unchanged)."""
    return _config(spark, root)


def config_lookup(spark: SparkSession, root: str, source_table: str = DEFAULT_TABLE) -> DataFrame:
    """Mapping rows whose source table equals ``source_table`` exactly; case and blanks count, as in a run."""
    return cfg.config_lookup(_config(spark, root), source_table)


def config_first_match(spark: SparkSession, root: str, source_table: str = DEFAULT_TABLE) -> DataFrame:
    """The one mapping a run of ``source_table`` uses (first in order of the five fields); fails when there is none."""
    return cfg.config_first_match(_config(spark, root), source_table)


def derive_names(spark: SparkSession, root: str, stage_root: str = DEFAULT_STAGE_ROOT) -> DataFrame:
    """Export file name, stage prefix, log table and three-part target name of every mapping, as a run derives them."""
    return cfg.derive_names(_config(spark, root), stage_root)


def mapping_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Source tables the mapping names more than once, with their distinct targets: these make a run's target a matter of order."""
    return cfg.mapping_duplicates(_config(spark, root))


def mapping_missing_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Mappings whose source table the catalog lacks; a run of them would create a target with no columns."""
    return cfg.mapping_missing_catalog(_config(spark, root), _columns(spark, root))


def unmapped_catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """Catalog tables and views that no mapping names, which a migration wave would leave behind."""
    return cfg.unmapped_catalog_tables(_columns(spark, root), _config(spark, root))


def target_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Target names that two or more different sources map to, where one load would overwrite another."""
    return cfg.target_name_collisions(_config(spark, root))


def catalog_filter(
    spark: SparkSession, root: str, database: str = DEFAULT_FILTER_DATABASE, table: str = DEFAULT_FILTER_TABLE
) -> DataFrame:
    """Catalog rows of one table, database and table names matched ignoring case and trailing blanks."""
    return cat.catalog_filter(_columns(spark, root), database, table)


def column_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Each column's position from 1 in its table, gaps from dropped columns closed: the order rows bind by."""
    return cat.column_ordinal(_columns(spark, root))


def decode_column_type(spark: SparkSession, root: str) -> DataFrame:
    """The source's type text of every catalog column, decoded from its type code and parameters."""
    return cat.decode_column_type(_columns(spark, root))


def decode_index_type(spark: SparkSession, root: str) -> DataFrame:
    """Every index row labelled with the name of its index kind."""
    return cat.decode_index_type(_indices(spark, root))


def decode_charset(spark: SparkSession, root: str) -> DataFrame:
    """The character-set clause of every catalog column ('' for non-character columns)."""
    return cat.decode_charset(_columns(spark, root))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog field as trimmed text, NULL as ''."""
    return cat.normalize_text(_columns(spark, root))


def catalog_index_join(spark: SparkSession, root: str) -> DataFrame:
    """Catalog columns with the index rows naming them; a column in several indexes appears once per index."""
    return cat.catalog_index_join(_columns(spark, root), _indices(spark, root))


def index_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Columns sitting in two or more indexes, which an index-joined column listing would repeat."""
    return cat.index_fanout(_columns(spark, root), _indices(spark, root))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Seven-string descriptors of every catalog column, the view of a table that export and target schemas are built from."""
    return cat.describe_columns(_columns(spark, root))


def describe_table(
    spark: SparkSession, root: str, database: str = DEFAULT_FILTER_DATABASE, table: str = DEFAULT_FILTER_TABLE
) -> DataFrame:
    """Seven-string descriptors of one table, as a migration of it uses them."""
    return cat.describe_table(_columns(spark, root), database, table)


def primary_index_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each table's primary index columns in order: its natural split and distribution key for parallel reads."""
    return cat.primary_index_columns(_indices(spark, root))


def tables_without_primary_index(spark: SparkSession, root: str) -> DataFrame:
    """Base tables with no primary index, which have no natural column to split parallel reads on."""
    return cat.tables_without_primary_index(_columns(spark, root), _indices(spark, root))


def charset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Character columns per declared character set, to plan text encoding on the target."""
    return cat.charset_profile(_columns(spark, root))


def catalog_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns and tables per database and type code, to size and plan a migration wave."""
    return cat.catalog_type_profile(_columns(spark, root))


def spark_type_mapping(spark: SparkSession, root: str) -> DataFrame:
    """The Spark type that carries every catalog column, or NULL where a type override is needed."""
    return sch.spark_type_mapping(_columns(spark, root))


def target_drift(spark: SparkSession, root: str) -> DataFrame:
    """Loaded targets whose columns no longer match what their source's catalog implies, so that they need a re-create."""
    return sch.target_drift(_config(spark, root), read_table(spark, root, "catalog_columns"), read_table(spark, root, "target_columns"))


def unsupported_columns(spark: SparkSession, root: str) -> DataFrame:
    """Catalog columns no built-in Spark type carries, with the reason, so overrides can be supplied before migrating."""
    return sch.unsupported_columns(_columns(spark, root))


def spark_ddl_per_table(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog table's Spark column list, NULL while any of its columns needs an override."""
    return sch.spark_ddl_per_table(_columns(spark, root))


def export_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog table's export column list (``name type``, dates as varchar(10))."""
    return sch.export_schema(_columns(spark, root))


def target_ddl(spark: SparkSession, root: str) -> DataFrame:
    """The create-or-replace statement, in the source's type text, for every mapping whose source is catalogued."""
    return sch.target_ddl(_config(spark, root), _columns(spark, root))


# --- DuckDB statements of what the jobs above return --------------------------
# Each runs over the input tables registered as views under their own names.

# Source type text per code, as (code, template) rows; {L}, {p}, {s} stand
# for column length, total digits and fractional digits.
TYPE_TEXT_VALUES_SQL = """
type_templates(code, tmpl) AS (VALUES
  ('BF', 'BYTE({L})'), ('BV', 'VARBYTE({L})'), ('CF', 'CHAR({L})'), ('CV', 'VARCHAR({L})'),
  ('D', 'DECIMAL({p},{s})'), ('DA', 'INTDATE'), ('F', 'FLOAT'), ('I1', 'BYTEINT'), ('I2', 'SMALLINT'),
  ('I8', 'BIGINT'), ('I', 'INTEGER'), ('AT', 'TIME({s})'), ('TS', 'TIMESTAMP({s})'),
  ('TZ', 'TIME({s}) WITH TIME ZONE'), ('SZ', 'TIMESTAMP({s}) WITH TIME ZONE'),
  ('YR', 'INTERVAL YEAR({p})'), ('YM', 'INTERVAL YEAR({p}) TO MONTH'), ('MO', 'INTERVAL MONTH({p})'),
  ('DY', 'INTERVAL DAY({p})'), ('DH', 'INTERVAL DAY({p}) TO HOUR'), ('DM', 'INTERVAL DAY({p}) TO MINUTE'),
  ('DS', 'INTERVAL DAY({p}) TO SECOND({s})'), ('HR', 'INTERVAL HOUR({p})'), ('HM', 'INTERVAL HOUR({p}) TO MINUTE'),
  ('HS', 'INTERVAL HOUR({p}) TO SECOND({s})'), ('MI', 'INTERVAL MINUTE({p})'),
  ('MS', 'INTERVAL MINUTE({p}) TO SECOND({s})'), ('SC', 'INTERVAL SECOND({p},{s})'), ('BO', 'BLOB({L})'),
  ('CO', 'CLOB({L})'), ('PD', 'PERIOD(DATE)'), ('PM', 'PERIOD(TIMESTAMP({s}) WITH TIME ZONE)'),
  ('PS', 'PERIOD(TIMESTAMP({s}))'), ('PT', 'PERIOD(TIME({s}))'), ('PZ', 'PERIOD(TIME({s}) WITH TIME ZONE)'),
  ('++', 'TD_ANYTYPE'), ('JN', 'JSON({L})'), ('VA', 'TD_VALIST'), ('XM', 'XML')
)"""

# catalog_columns plus code (no trailing blanks) and type_text.
TYPED_CATALOG_SQL = (
    "WITH"
    + TYPE_TEXT_VALUES_SQL
    + """,
coded AS (
  SELECT *, rtrim(column_type) AS code, CAST(column_length AS VARCHAR) AS l_txt,
         CAST(decimal_total_digits AS VARCHAR) AS p_txt, CAST(decimal_fractional_digits AS VARCHAR) AS s_txt
  FROM catalog_columns
),
typed AS (
  SELECT coded.*,
    CASE
      WHEN code IS NULL THEN NULL
      WHEN code = 'N' THEN 'NUMBER(' || CASE WHEN decimal_total_digits = -128 THEN '*' ELSE p_txt END
           || CASE WHEN decimal_fractional_digits IN (0, -128) THEN '' ELSE ',' || s_txt END || ')'
      WHEN code = 'UT' THEN coalesce(column_udt_name, '<Unknown> UT')
      WHEN code IN ('A1', 'AN') THEN coalesce('SYSUDTLIB.' || column_udt_name, '<Unknown> ' || code)
      WHEN tmpl IS NULL THEN '<Unknown> ' || code
      WHEN (tmpl LIKE '%{L}%' AND l_txt IS NULL) OR (tmpl LIKE '%{p}%' AND p_txt IS NULL)
           OR (tmpl LIKE '%{s}%' AND s_txt IS NULL) THEN NULL
      ELSE replace(replace(replace(tmpl, '{L}', coalesce(l_txt, '')), '{p}', coalesce(p_txt, '')),
                   '{s}', coalesce(s_txt, ''))
    END AS type_text
  FROM coded LEFT JOIN type_templates USING (code)
)"""
)

# Descriptor rows of every catalog column.
DESCRIPTOR_SQL = (
    TYPED_CATALOG_SQL
    + """,
descriptors AS (
  SELECT coalesce(trim(database_name), '') AS database_name, coalesce(trim(table_name), '') AS table_name,
         CAST(row_number() OVER (PARTITION BY upper(rtrim(database_name)), upper(rtrim(table_name))
                                 ORDER BY column_id, column_name) AS VARCHAR) AS ordinal,
         coalesce(trim(column_name), '') AS column_name, coalesce(trim(type_text), '') AS data_type,
         coalesce(trim(CAST(column_length AS VARCHAR)), '') AS column_length,
         coalesce(trim(column_format), '') AS column_format,
         upper(rtrim(database_name)) AS db_key, upper(rtrim(table_name)) AS tbl_key, column_id,
         column_name AS raw_name
  FROM typed
)"""
)

CONFIG_SCAN_SQL = """
SELECT source_table, source_database, target_table, target_database, target_schema FROM table_map
"""

CONFIG_LOOKUP_SQL = """
SELECT source_table, source_database, target_table, target_database, target_schema
FROM table_map WHERE source_table = 'LEDGER_ENTRIES'
"""

CONFIG_FIRST_MATCH_SQL = """
SELECT source_table, source_database, target_table, target_database, target_schema
FROM table_map WHERE source_table = 'LEDGER_ENTRIES'
ORDER BY source_table NULLS LAST, source_database NULLS LAST, target_table NULLS LAST,
         target_database NULLS LAST, target_schema NULLS LAST
LIMIT 1
"""

DERIVE_NAMES_SQL = """
SELECT source_table, source_database, source_table || '_export' AS export_name,
       'stage/' || source_table || '_export/' AS stage_prefix,
       source_database || '.LOG_' || source_table AS log_table,
       target_database || '.' || target_schema || '.' || target_table AS target_name
FROM table_map
"""

MAPPING_DUPLICATES_SQL = """
SELECT upper(trim(source_database)) AS source_database, upper(trim(source_table)) AS source_table,
       count(*) AS mapping_rows,
       count(DISTINCT (coalesce(target_database, '<null>'), target_database IS NULL,
                       coalesce(target_schema, '<null>'), target_schema IS NULL,
                       coalesce(target_table, '<null>'), target_table IS NULL)) AS distinct_targets
FROM table_map GROUP BY 1, 2 HAVING count(*) >= 2
"""

MAPPING_MISSING_CATALOG_SQL = """
SELECT DISTINCT m.source_database, m.source_table FROM table_map m
WHERE NOT EXISTS (SELECT 1 FROM catalog_columns c
                  WHERE upper(rtrim(c.database_name)) = upper(rtrim(m.source_database))
                    AND upper(rtrim(c.table_name)) = upper(rtrim(m.source_table)))
"""

UNMAPPED_CATALOG_TABLES_SQL = """
SELECT upper(trim(database_name)) AS database_name, upper(trim(table_name)) AS table_name, count(*) AS column_count
FROM catalog_columns c
WHERE NOT EXISTS (SELECT 1 FROM table_map m
                  WHERE upper(trim(m.source_database)) = upper(trim(c.database_name))
                    AND upper(trim(m.source_table)) = upper(trim(c.table_name)))
GROUP BY 1, 2
"""

TARGET_NAME_COLLISIONS_SQL = """
SELECT upper(trim(target_database)) || '.' || upper(trim(target_schema)) || '.' || upper(trim(target_table)) AS target_name,
       count(DISTINCT (upper(trim(source_database)), upper(trim(source_table)))) AS source_count
FROM table_map
WHERE target_database IS NOT NULL AND target_schema IS NOT NULL AND target_table IS NOT NULL
GROUP BY 1 HAVING source_count >= 2
"""

CATALOG_FILTER_SQL = """
SELECT * FROM catalog_columns
WHERE upper(rtrim(database_name)) = 'FINANCE' AND upper(rtrim(table_name)) = 'LEDGER_ENTRIES'
"""

COLUMN_ORDINAL_SQL = """
SELECT database_name, table_name, column_name, column_id,
       CAST(row_number() OVER (PARTITION BY upper(rtrim(database_name)), upper(rtrim(table_name))
                               ORDER BY column_id, column_name) AS INTEGER) AS ordinal
FROM catalog_columns
"""

DECODE_COLUMN_TYPE_SQL = TYPED_CATALOG_SQL + """
SELECT database_name, table_name, column_name, column_type, type_text FROM typed
"""

DECODE_INDEX_TYPE_SQL = """
WITH labels(code, label) AS (VALUES
  ('P', 'Nonpartitioned primary index'), ('Q', 'Partitioned primary index'), ('S', 'Secondary index'),
  ('J', 'n index'), ('N', 'Hash index'), ('K', 'Primary key'), ('U', 'Unique constraint'),
  ('V', 'Value-ordered secondary index'), ('H', 'Hash-ordered ALL covering secondary index'),
  ('O', 'Valued-ordered ALL covering secondary index'), ('I', 'dering column of a composite secondary index'),
  ('G', 'Geospatial non-unique secondary index.'), ('M', 'Multi column statistics'),
  ('D', 'Derived column partition statistics'), ('1', 'field1 column of a join or hash index'),
  ('2', ' field2 column of a join or hash index'))
SELECT i.database_name, i.table_name, i.column_name, i.index_type, i.index_number, i.column_position,
       l.label AS index_label
FROM catalog_indices i LEFT JOIN labels l ON rtrim(i.index_type) = l.code
"""

DECODE_CHARSET_SQL = """
SELECT database_name, table_name, column_name, column_type, char_type,
       CASE WHEN rtrim(column_type) IN ('CV', 'CF', 'CO') AND char_type BETWEEN 1 AND 5
            THEN ' CHARACTER SET ' || ['LATIN', 'UNICODE', 'KANJISJIS', 'GRAPHIC', 'KANJI1'][char_type]
            ELSE '' END AS charset_clause
FROM catalog_columns
"""

NORMALIZE_TEXT_SQL = """
SELECT coalesce(trim(database_name), '') AS database_name, coalesce(trim(table_name), '') AS table_name,
       coalesce(trim(column_name), '') AS column_name, coalesce(CAST(column_id AS VARCHAR), '') AS column_id,
       coalesce(trim(column_type), '') AS column_type, coalesce(CAST(column_length AS VARCHAR), '') AS column_length,
       coalesce(trim(column_format), '') AS column_format,
       coalesce(CAST(decimal_total_digits AS VARCHAR), '') AS decimal_total_digits,
       coalesce(CAST(decimal_fractional_digits AS VARCHAR), '') AS decimal_fractional_digits,
       coalesce(trim(column_udt_name), '') AS column_udt_name, coalesce(CAST(char_type AS VARCHAR), '') AS char_type,
       coalesce(trim(partitioning_column), '') AS partitioning_column
FROM catalog_columns
"""

CATALOG_INDEX_JOIN_SQL = """
SELECT c.database_name, c.table_name, c.column_name, c.column_id, c.column_type, c.partitioning_column,
       i.index_type, i.index_number, i.column_position
FROM catalog_columns c LEFT JOIN catalog_indices i
  ON upper(rtrim(c.database_name)) = upper(rtrim(i.database_name))
 AND upper(rtrim(c.table_name)) = upper(rtrim(i.table_name))
 AND upper(rtrim(c.column_name)) = upper(rtrim(i.column_name))
"""

INDEX_FANOUT_SQL = """
SELECT database_name, table_name, column_name, count(*) AS index_rows
FROM (""" + CATALOG_INDEX_JOIN_SQL + """) j
WHERE index_type IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

DESCRIBE_COLUMNS_SQL = DESCRIPTOR_SQL + """
SELECT database_name, table_name, ordinal, column_name, data_type, column_length, column_format FROM descriptors
"""

DESCRIBE_TABLE_SQL = DESCRIPTOR_SQL + """
SELECT database_name, table_name, ordinal, column_name, data_type, column_length, column_format FROM descriptors
WHERE db_key = 'FINANCE' AND tbl_key = 'LEDGER_ENTRIES'
"""

EXPORT_SCHEMA_SQL = DESCRIPTOR_SQL + """
SELECT min(database_name) AS database_name, min(table_name) AS table_name,
       string_agg(column_name || ' ' || CASE WHEN data_type = 'INTDATE' THEN 'varchar(10)' ELSE data_type END, ','
                  ORDER BY column_id, raw_name) AS schema_text
FROM descriptors GROUP BY db_key, tbl_key
"""

TARGET_DDL_SQL = DESCRIPTOR_SQL + """,
cols AS (
  SELECT db_key, tbl_key, string_agg(column_name || ' ' || data_type, ',' ORDER BY column_id, raw_name) AS col_list
  FROM descriptors GROUP BY db_key, tbl_key
)
SELECT m.source_table, m.source_database,
       'create or replace table ' || m.target_database || '.' || m.target_schema || '.' || m.target_table
       || ' (' || c.col_list || ' );' AS ddl
FROM table_map m JOIN cols c
  ON upper(rtrim(m.source_database)) = c.db_key AND upper(rtrim(m.source_table)) = c.tbl_key
"""

# Spark SQL type per catalog column (NULL when no built-in type carries it).
SPARK_TYPED_SQL = """
WITH coded AS (SELECT *, rtrim(column_type) AS code FROM catalog_columns),
num AS (
  SELECT *,
    CASE WHEN decimal_total_digits = -128 THEN 38 ELSE decimal_total_digits END AS n_p,
    CASE WHEN decimal_total_digits = -128 AND decimal_fractional_digits = -128 THEN 18
         WHEN decimal_fractional_digits = -128 THEN 0 ELSE decimal_fractional_digits END AS n_s
  FROM coded
),
spark_typed AS (
  SELECT *,
    CASE
      WHEN code IN ('CF', 'CV') AND (column_length IS NULL OR column_length < 1) THEN NULL
      WHEN code = 'D' AND (decimal_total_digits IS NULL OR decimal_fractional_digits IS NULL
           OR decimal_total_digits NOT BETWEEN 1 AND 38 OR decimal_fractional_digits < 0
           OR decimal_fractional_digits > decimal_total_digits) THEN NULL
      WHEN code = 'N' AND (n_p IS NULL OR n_s IS NULL OR n_p NOT BETWEEN 1 AND 38 OR n_s < 0 OR n_s > n_p) THEN NULL
      WHEN code = 'CF' THEN 'char(' || column_length || ')'
      WHEN code = 'CV' THEN 'varchar(' || column_length || ')'
      WHEN code = 'D' THEN 'decimal(' || decimal_total_digits || ',' || decimal_fractional_digits || ')'
      WHEN code = 'N' THEN 'decimal(' || n_p || ',' || n_s || ')'
      WHEN code IN ('BF', 'BV', 'BO') THEN 'binary'
      WHEN code IN ('CO', 'AT', 'TZ', 'JN', 'XM', 'UT', 'A1', 'AN') THEN 'string'
      WHEN code = 'DA' THEN 'date'
      WHEN code = 'F' THEN 'double'
      WHEN code = 'I1' THEN 'tinyint'
      WHEN code = 'I2' THEN 'smallint'
      WHEN code = 'I8' THEN 'bigint'
      WHEN code = 'I' THEN 'int'
      WHEN code = 'TS' THEN 'timestamp_ntz'
      WHEN code = 'SZ' THEN 'timestamp'
      WHEN code = 'YR' THEN 'interval year'
      WHEN code = 'YM' THEN 'interval year to month'
      WHEN code = 'MO' THEN 'interval month'
      WHEN code = 'DY' THEN 'interval day'
      WHEN code = 'DH' THEN 'interval day to hour'
      WHEN code = 'DM' THEN 'interval day to minute'
      WHEN code = 'DS' THEN 'interval day to second'
      WHEN code = 'HR' THEN 'interval hour'
      WHEN code = 'HM' THEN 'interval hour to minute'
      WHEN code = 'HS' THEN 'interval hour to second'
      WHEN code = 'MI' THEN 'interval minute'
      WHEN code = 'MS' THEN 'interval minute to second'
      WHEN code = 'SC' THEN 'interval second'
      WHEN code = 'PD' THEN 'struct<begin:date,end:date>'
      WHEN code = 'PM' THEN 'struct<begin:timestamp,end:timestamp>'
      WHEN code = 'PS' THEN 'struct<begin:timestamp_ntz,end:timestamp_ntz>'
      WHEN code IN ('PT', 'PZ') THEN 'struct<begin:string,end:string>'
    END AS spark_type
  FROM num
)"""

SPARK_TYPE_MAPPING_SQL = SPARK_TYPED_SQL + """
SELECT database_name, table_name, column_name, column_type, spark_type FROM spark_typed
"""

UNSUPPORTED_COLUMNS_SQL = SPARK_TYPED_SQL + """
SELECT database_name, table_name, column_name, column_type,
  CASE WHEN code IS NULL THEN 'no_type'
       WHEN code IN ('++', 'VA') THEN 'needs_override'
       WHEN code NOT IN ('BF', 'BV', 'CF', 'CV', 'D', 'DA', 'F', 'I1', 'I2', 'I8', 'I', 'AT', 'TS', 'TZ', 'SZ',
                         'YR', 'YM', 'MO', 'DY', 'DH', 'DM', 'DS', 'HR', 'HM', 'HS', 'MI', 'MS', 'SC', 'BO', 'CO',
                         'PD', 'PM', 'PS', 'PT', 'PZ', 'UT', '++', 'N', 'A1', 'AN', 'JN', 'VA', 'XM') THEN 'unknown_code'
       ELSE 'bad_parameters' END AS reason
FROM spark_typed WHERE spark_type IS NULL
"""

SPARK_DDL_PER_TABLE_SQL = SPARK_TYPED_SQL + """
SELECT min(trim(database_name)) AS database_name, min(trim(table_name)) AS table_name,
       count(*) AS column_count, count(*) - count(spark_type) AS unsupported_count,
       CASE WHEN count(*) = count(spark_type)
            THEN string_agg(trim(column_name) || ' ' || spark_type, ', ' ORDER BY column_id, column_name) END AS spark_ddl
FROM spark_typed GROUP BY upper(rtrim(database_name)), upper(rtrim(table_name))
"""

CATALOG_TYPE_PROFILE_SQL = """
SELECT upper(trim(database_name)) AS database_name, rtrim(column_type) AS type_code, count(*) AS column_count,
       count(DISTINCT upper(rtrim(table_name))) AS table_count
FROM catalog_columns GROUP BY 1, 2
"""

PRIMARY_INDEX_COLUMNS_SQL = """
SELECT database_name, table_name, rtrim(index_type) AS index_type,
       string_agg(trim(column_name), ',' ORDER BY column_position, trim(column_name)) AS pi_columns
FROM catalog_indices
WHERE rtrim(index_type) IN ('P', 'Q') AND column_name IS NOT NULL
GROUP BY 1, 2, 3
"""

TABLES_WITHOUT_PRIMARY_INDEX_SQL = """
WITH tables AS (
  SELECT upper(rtrim(database_name)) AS db_key, upper(rtrim(table_name)) AS tbl_key,
         min(trim(database_name)) AS database_name, min(trim(table_name)) AS table_name, count(column_type) AS typed
  FROM catalog_columns GROUP BY 1, 2
),
primaries AS (
  SELECT DISTINCT upper(rtrim(database_name)) AS db_key, upper(rtrim(table_name)) AS tbl_key
  FROM catalog_indices WHERE rtrim(index_type) IN ('P', 'Q')
)
SELECT database_name, table_name FROM tables t
WHERE typed > 0 AND NOT EXISTS (SELECT 1 FROM primaries p WHERE p.db_key = t.db_key AND p.tbl_key = t.tbl_key)
"""

CHARSET_PROFILE_SQL = """
SELECT CASE WHEN char_type BETWEEN 1 AND 5
            THEN 'CHARACTER SET ' || ['LATIN', 'UNICODE', 'KANJISJIS', 'GRAPHIC', 'KANJI1'][char_type]
            ELSE '' END AS charset,
       count(*) AS column_count
FROM catalog_columns WHERE rtrim(column_type) IN ('CV', 'CF', 'CO')
GROUP BY 1
"""


def mapping_resolution(spark: SparkSession, root: str) -> DataFrame:
    """The mapping every mapped source table name resolves to, with its number of mapping rows."""
    return cfg.mapping_resolution(_config(spark, root))


MAPPING_RESOLUTION_SQL = """
SELECT source_table, source_database, target_table, target_database, target_schema, mapping_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY source_table) AS mapping_rows,
         row_number() OVER (PARTITION BY source_table
                            ORDER BY source_database NULLS LAST, target_table NULLS LAST,
                                     target_database NULLS LAST, target_schema NULLS LAST) AS rn
  FROM table_map) WHERE rn = 1
"""
