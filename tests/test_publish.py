"""Versioned publishing round trips, and dimension filters."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise import jobs
from lanewise.session import output_location
from lanewise.sources import sinks
from lanewise.sources.codemap import append_code_map, service_code_pairs
from lanewise.sources.tables import Sources, current_locations, parameter_rows


def test_publish_round_trip_and_newest_version_wins(spark):
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    assert sorted(sinks.publish_table(first, where).collect()) == sorted(first.collect())
    second = spark.createDataFrame([(3, "c")], "id int, v string")
    sinks.publish_table(second, where)
    assert [tuple(r) for r in sinks.read_published(spark, where).collect()] == [(3, "c")]


def test_publish_writes_rows_where_they_were_made(spark):
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    out = sinks.publish_table(spark.range(0, 40, 1, 4), where)
    assert out.count() == 40
    assert out.select(F.input_file_name()).distinct().count() == 4  # a shuffle would have merged so few rows


def test_publish_projects_to_the_declared_schema(spark):
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    df = spark.createDataFrame([(1, "a", 9.5)], "id int, v string, extra double")
    out = sinks.publish_table(df, where, schema=StructType.fromDDL("v string, id long"))
    assert out.columns == ["v", "id"] and out.first()["id"] == 1
    with pytest.raises(ValueError):
        sinks.publish_table(df, where + "2", schema=StructType.fromDDL("id int, missing string"))


def test_published_report_rerun_is_identical(spark, data_root):
    root = f"{data_root}/sf0.001"
    a = sorted(tuple(r) for r in jobs.freight_audit_mart(spark, root).collect())
    b = sorted(tuple(r) for r in jobs.freight_audit_mart(spark, root).collect())
    assert a == b


def test_dimension_filters(spark, data_root):
    s = Sources(spark, f"{data_root}/odd")
    locs = s.locations
    all_current = current_locations(locs)
    channel = locs.where(F.upper(F.trim("is_current")) == "Y").select(F.trim("channel_id")).where(
        F.col("trim(channel_id)").isNotNull()).first()[0]
    one = current_locations(locs, channel)
    assert 0 < one.count() < all_current.count()
    assert one.where(F.trim("channel_id") != channel).count() == 0
    params = spark.createDataFrame([(" g1 ", "a", 1), ("g2", "b", 2)], "group string, name string, value int")
    assert [tuple(r) for r in parameter_rows(params, "g1").collect()] == [("g1", "a", "1")]


def test_code_map_keeps_each_pair_once(spark):
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    tenders = spark.createDataFrame(
        [(" TL ", "truck"), ("TL", "TRUCK"), ("IM", "intermodal"), ("XX", None), ("", "TRUCK"), (None, "TRUCK")], "service string, mode string")
    first = {("TL", "Truckload"), ("IM", "Intermodal"), ("XX", None)}
    for _ in range(2):
        rows = [tuple(r) for r in append_code_map(spark, service_code_pairs(tenders), where).collect()]
        assert len(rows) == 3 and set(rows) == first
    more = spark.createDataFrame([("RR", "rail"), ("TL", "truck")], "service string, mode string")
    rows = [tuple(r) for r in append_code_map(spark, service_code_pairs(more), where).collect()]
    assert len(rows) == 4 and set(rows) == first | {("RR", "Rail")}


def test_snapshot_counts_rows_and_nulls_as_it_writes(spark):
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    rows = spark.createDataFrame([(1, None), (2, ""), (None, None)], "`id.x` int, v string").repartition(3)
    for frame, n, nulls in ((rows, 3, {"id.x": 1, "v": 2}), (rows.where("v = 'none'"), 0, {"id.x": 0, "v": 0}), (rows.limit(0), 0, {"id.x": 0, "v": 0})):
        table, found, missing = sinks.snapshot_stage(frame, where)
        assert (table.count(), found, missing) == (n, n, nulls)
        assert sinks.read_published(spark, where).count() == n


def test_stage_snapshots_count_what_is_saved(spark, data_root):
    rows = jobs.hub_stage_snapshots(spark, f"{data_root}/odd").collect()
    assert len({r.table_name for r in rows}) == 5
    for r in rows:
        table = sinks.read_published(spark, output_location(spark, r.table_name))
        assert (r.row_count, r.null_count) == (table.count(), table.where(table[r.column_name].isNull()).count())
