"""The full refresh, and tables that are made from published ones."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from decimal import Decimal

from lanewise import jobs, refresh
from lanewise.plans import fill, marts
from lanewise.session import output_location
from lanewise.sources import sinks, tables

RUN_AT = dt.datetime(2025, 1, 1)


def test_refresh_publishes_every_table_and_a_second_run_adds_no_rows(spark, data_root, monkeypatch):
    root = f"{data_root}/odd"
    built = []
    for name in ("on_time_hub", "fill_hub"):
        monkeypatch.setattr(refresh.marts, name, lambda *a, _f=getattr(marts, name), _n=name, **b: built.append(_n) or _f(*a, **b))
    first = [tuple(r) for r in jobs.reporting_refresh(spark, root).collect()]
    assert built == ["on_time_hub", "fill_hub"]
    assert sorted(jobs.reporting_refresh(spark, root).collect()) == sorted(first)
    assert {name for name, _, _ in first} == set(refresh.REPORTS) and len(first) == 12
    for name, n, stamp in first:
        table = sinks.read_published(spark, output_location(spark, name))
        assert stamp == RUN_AT and table.count() == n == getattr(jobs, name)(spark, root).count()
        assert table.where(table.last_update_utc != RUN_AT).count() == 0


def test_full_run_measures_the_weeks_once_for_both_scorecards(spark, data_root, monkeypatch):
    measured, weekly_delivery = [], marts.weekly_delivery
    monkeypatch.setattr(refresh.marts, "weekly_delivery", lambda *a: measured.append(1) or weekly_delivery(*a))
    run = refresh.Refresh(spark, f"{data_root}/odd", jobs.DEFAULT_AS_OF, full=True)
    counts = [run.publish(name).count() for name in ("scorecard_by_tender", "scorecard_by_delivery")]
    assert len(measured) == 1 and all(measure.is_cached for measure in run.measures)
    for measure in run.measures:
        measure.unpersist()
    assert counts == [getattr(jobs, name)(spark, f"{data_root}/odd").count() for name in ("scorecard_by_tender", "scorecard_by_delivery")]


def test_marts_read_published_hubs_until_the_sources_change(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/data"
    shutil.copytree(f"{data_root}/odd", root, copy_function=shutil.copyfile)
    jobs.customer_on_time_mart(spark, root)
    run = refresh.Refresh(spark, root, jobs.DEFAULT_AS_OF)
    files = refresh.REPORTS["interplant_on_time_mart"].build(run).inputFiles()
    assert files and all("/customer_on_time_mart/" in file for file in files)
    rows = jobs.on_time_hub(spark, root).count()
    shutil.copy(f"{data_root}/sf0.001/shipment_events.parquet", f"{root}/shipment_events.parquet")
    assert refresh.Refresh(spark, root, jobs.DEFAULT_AS_OF).table("on_time_hub").count() != rows


def test_tables_without_rows_are_published(spark):
    where = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    empty = spark.createDataFrame([], "id int, month date")
    assert sinks.publish_table(empty, where, partition_by=["month"]).count() == 0
    assert sinks.read_published(spark, where).columns == ["id", "month"]


def test_listed_origins_are_whole_zones_or_starts_of_zones(spark):
    params = spark.createDataFrame(
        [("LISTED_ZONE", "a", "SZ21 "), ("LISTED_PREFIX", "a", "Z9"), ("LISTED_PREFIX", "b", None), ("LISTED_PREFIX", "c", " "), ("FILL", "a", "X")],
        "param_group string, name string, value string")
    zones = spark.createDataFrame([(z,) for z in ("SZ21", " SZ21", "SZ215", "Z9", "Z91", "AZ9", "X", "", None)], "origin_zone string")
    assert sorted(r[0] for r in fill.listed_zones(zones, tables.listed_origins(params)).collect()) == ["SZ21", "Z9", "Z91"]


def test_listed_origins_change_the_fill_buckets(spark, data_root):
    s = tables.Sources(spark, f"{data_root}/sf0.01")
    frame = lambda listed: fill.fill_lines(s.delivery_lines, s.truck_plans, s.vehicles, s.tenders, listed)
    marked = frame(tables.listed_origins(s.parameters))
    zones = {r[0] for r in marked.where("listed_origin").select("origin_zone").distinct().collect()}
    assert zones and all(z.startswith(("SZ21", "SZ24")) or z in ("SZ2153", "SZ2270", "SZ2387", "SZ2504") for z in zones)
    assert marked.count() == frame(None).count()
    total = lambda f: fill.fill_opportunity(f).where("listed_origin OR NOT listed_origin").groupBy().sum("segment_amt").first()[0]
    assert total(marked) != total(frame(None))


def test_unit_costs_add_up_per_load_and_unit(spark):
    rows = [("0012", " bu01", 2.0, 0.5, 7.0, 3), ("12", "BU01", 1.0, None, None, 4), ("12", "BU01", 1.0, None, None, 4), ("13", "BU02", None, None, None, 5)]
    table = spark.createDataFrame([(*r[:5], Decimal(r[5])) for r in rows],
                                  "load_id string, business_unit string, units double, step_factor double, distance double, total_cost decimal(18,2)")
    found = {(r.load_id, r.business_unit): (r.units, int(r.unit_cost)) for r in marts.unit_costs(table).collect()}
    assert found == {("12", "BU01"): (3.0, 7), ("13", "BU02"): (None, 5)}
