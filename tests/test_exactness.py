"""Values that a migration must neither change nor cut, and partial stages it must refuse."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareshift.functions.csv import text_to_value, value_text
from wareshift.plans.targets import IncompleteLoad, TargetCatalog
from wareshift.operators.schema import ColumnSpec, TableSpec, apply_schema


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_round_trip_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # The first time doesn't exist in New York; the second is older than standard time.
        times = spark.sql("SELECT explode(array(timestamp_ntz'2024-03-10 02:30:00.5', timestamp_ntz'1800-01-01 00:00:00', timestamp_ntz'2020-02-29 23:59:59.000001')) AS t")
        zoned = times.select(F.col("t"), F.timestamp_micros(F.lit(-5364662400000000)).alias("z"))
        text = zoned.select("*", value_text(F.col("t"), T.TimestampNTZType()).alias("tt"), value_text(F.col("z"), T.TimestampType()).alias("zt"))
        back = text.where(text_to_value(F.col("tt"), T.TimestampNTZType()) == F.col("t")).where(text_to_value(F.col("zt"), T.TimestampType()) == F.col("z"))
        assert back.count() == 3
        assert text.select("tt").first()[0] == "2024-03-10 02:30:00.500000"
        period = F.struct(F.col("z").alias("begin"), F.timestamp_micros(F.lit(1)).alias("end"), F.array("t").alias("local"))
        nested = zoned.select(period.alias("p"))
        kind = nested.schema["p"].dataType
        assert nested.where(text_to_value(value_text(F.col("p"), kind), kind) == F.col("p")).count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _spec(table_type: str) -> TableSpec:
    return TableSpec("DB", "T", (ColumnSpec(ordinal=1, name="C", code="CV", type_text=table_type, table_type=table_type, length=3, reason=None),))


def test_text_longer_than_declared_fails_before_the_export(spark):
    fits, blank = (spark.createDataFrame([(v,)], "c string") for v in ("abc", "abc  "))
    assert apply_schema(fits, _spec("varchar(3)")).first()[0] == "abc"
    with pytest.raises(Exception, match="longer than varchar"):
        apply_schema(blank, _spec("varchar(3)")).collect()


def test_partial_stage_keeps_the_old_target(spark):
    targets = TargetCatalog(spark, prefix="exactness_")
    target = targets.name("D", "S", "T")
    targets.load(target, _spec("varchar(3)"), spark.createDataFrame([("old",)], "c string"))
    fresh = targets.prepare(target, _spec("varchar(3)"))
    with pytest.raises(IncompleteLoad):
        targets.commit(fresh, target, spark.createDataFrame([("new",)], "c string"), expected=2)
    assert [r[0] for r in targets.table(target).collect()] == ["old"]
