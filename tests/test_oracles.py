"""Every job with an exact answer equals its DuckDB statement, on regular and odd data."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from wareshift.jobs import catalog as cj


# A catalog derived from `part` for the test: every type code, NULL and
# unconstrained parameters, names repeated across databases.
DERIVED_CATALOG_SQL = """
WITH seed AS (
  SELECT p_partkey AS k, p_size, 'DB_' || CAST(p_partkey % 3 AS STRING) AS db, p_brand AS tbl,
         'C_' || CAST(p_partkey AS STRING) AS col,
         substr('BFBVCFCVD DAF I1I2I8I ATTSTZSZYRYMMODYDHDMDSHRHMHSMIMSSCBOCOPDPMPSPTPZUT++N A1ANJNVAXMZZ',
                CAST(2 * (p_partkey % 44) + 1 AS INT), 2) AS code
  FROM part
)
SELECT db AS database_name, tbl AS table_name, col AS column_name,
       CAST(k + 1 AS INT) AS column_id, code AS column_type,
       CASE WHEN k % 97 <> 0 THEN p_size * 10 END AS column_length,
       CASE WHEN k % 7 <> 0 THEN ' X(10) ' END AS column_format,
       CASE WHEN code = 'N ' AND k % 5 = 0 THEN -128 ELSE 4 END AS decimal_total_digits,
       CASE WHEN code = 'N ' AND k % 3 = 1 THEN -128 ELSE CAST(k % 3 AS INT) END AS decimal_fractional_digits,
       CASE WHEN code IN ('UT', 'A1', 'AN') AND k % 3 <> 0 THEN 'MY_TYPE' END AS column_udt_name,
       CAST(k % 7 AS INT) AS char_type,
       CASE WHEN k % 13 = 0 THEN 'Y' ELSE 'N' END AS partitioning_column
FROM seed
"""

# Index rows and mappings derived the same way, for the test.
DERIVED_INDICES_SQL = """
WITH seed AS (
  SELECT p_partkey AS k, 'DB_' || CAST(p_partkey % 3 AS STRING) AS db, p_brand AS tbl,
         'C_' || CAST(p_partkey AS STRING) AS col
  FROM part
)
SELECT db AS database_name, tbl AS table_name, col AS column_name,
       substr('PQSJNKUVHOIGMD12?', CAST(k % 17 + 1 AS INT), 1) AS index_type,
       1 AS index_number, 1 AS column_position
FROM seed WHERE k % 5 = 0
UNION ALL
SELECT db, tbl, col, 'S', 2, 1 FROM seed WHERE k % 15 = 0
"""

DERIVED_MAP_SQL = """
SELECT DISTINCT p_brand AS source_table, 'DB_' || CAST(p_partkey % 3 AS STRING) AS source_database,
       upper(replace(p_brand, '#', '_')) AS target_table, 'spark_catalog' AS target_database,
       lower('DB_' || CAST(p_partkey % 3 AS STRING)) AS target_schema
FROM part
"""

DERIVED_CASES = [
    (cj.catalog_index_join, cj.CATALOG_INDEX_JOIN_SQL),
    (cj.index_fanout, cj.INDEX_FANOUT_SQL),
    (cj.primary_index_columns, cj.PRIMARY_INDEX_COLUMNS_SQL),
    (cj.tables_without_primary_index, cj.TABLES_WITHOUT_PRIMARY_INDEX_SQL),
    (cj.decode_index_type, cj.DECODE_INDEX_TYPE_SQL),
    (cj.target_ddl, cj.TARGET_DDL_SQL),
    (cj.mapping_duplicates, cj.MAPPING_DUPLICATES_SQL),
    (cj.mapping_missing_catalog, cj.MAPPING_MISSING_CATALOG_SQL),
    (cj.unmapped_catalog_tables, cj.UNMAPPED_CATALOG_TABLES_SQL),
    (cj.target_name_collisions, cj.TARGET_NAME_COLLISIONS_SQL),
    (cj.mapping_resolution, cj.MAPPING_RESOLUTION_SQL),
    (cj.decode_column_type, cj.DECODE_COLUMN_TYPE_SQL),
    (cj.describe_columns, cj.DESCRIBE_COLUMNS_SQL),
    (cj.spark_type_mapping, cj.SPARK_TYPE_MAPPING_SQL),
    (cj.unsupported_columns, cj.UNSUPPORTED_COLUMNS_SQL),
    (cj.spark_ddl_per_table, cj.SPARK_DDL_PER_TABLE_SQL),
    (cj.export_schema, cj.EXPORT_SCHEMA_SQL),
    (cj.catalog_type_profile, cj.CATALOG_TYPE_PROFILE_SQL),
    (cj.charset_profile, cj.CHARSET_PROFILE_SQL),
    (cj.column_ordinal, cj.COLUMN_ORDINAL_SQL),
    (cj.normalize_text, cj.NORMALIZE_TEXT_SQL),
    (cj.decode_charset, cj.DECODE_CHARSET_SQL),
]


@pytest.fixture(scope="module")
def derived_root(spark, data_dir):
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    spark.read.parquet(os.path.join(data_dir, "sf0.01", "part.parquet")).createOrReplaceTempView("part")
    rows = spark.sql(DERIVED_CATALOG_SQL).toPandas()
    root = tempfile.mkdtemp(prefix="wareshift-derived-")
    table = pa.Table.from_pandas(rows, preserve_index=False).cast(
        pa.schema(
            [
                ("database_name", pa.string()), ("table_name", pa.string()), ("column_name", pa.string()),
                ("column_id", pa.int32()), ("column_type", pa.string()), ("column_length", pa.int32()),
                ("column_format", pa.string()), ("decimal_total_digits", pa.int32()),
                ("decimal_fractional_digits", pa.int32()), ("column_udt_name", pa.string()),
                ("char_type", pa.int32()), ("partitioning_column", pa.string()),
            ]
        )
    )
    pq.write_table(table, os.path.join(root, "catalog_columns.parquet"))
    indices = spark.sql(DERIVED_INDICES_SQL).toPandas()
    pq.write_table(
        pa.Table.from_pandas(indices, preserve_index=False).cast(
            pa.schema(
                [
                    ("database_name", pa.string()), ("table_name", pa.string()), ("column_name", pa.string()),
                    ("index_type", pa.string()), ("index_number", pa.int32()), ("column_position", pa.int32()),
                ]
            )
        ),
        os.path.join(root, "catalog_indices.parquet"),
    )
    mappings = spark.sql(DERIVED_MAP_SQL).toPandas()
    pq.write_table(pa.Table.from_pandas(mappings, preserve_index=False), os.path.join(root, "table_map.parquet"))
    # Listings of any database show the session's views too.
    spark.catalog.dropTempView("part")
    return root


@pytest.mark.parametrize("job,sql", DERIVED_CASES, ids=[c[0].__name__ for c in DERIVED_CASES])
def test_catalog_jobs_on_derived_catalog(spark, derived_root, job, sql):
    assert_same(job(spark, derived_root), derived_root, sql)


def test_derived_catalog_facts(spark, derived_root):
    assert cj.catalog_index_join(spark, derived_root).count() == 2134
    assert cj.config_scan(spark, derived_root).count() == 75
    assert cj.config_first_match(spark, derived_root, source_table="Brand#1").first()["source_database"] == "DB_0"
    assert cj.catalog_filter(spark, derived_root, database="db_0", table="brand#1").count() == 28
    codes = {r["type_code"] for r in cj.catalog_type_profile(spark, derived_root).collect()}
    assert len(codes - {"ZZ"}) == 43 and "ZZ" in codes
