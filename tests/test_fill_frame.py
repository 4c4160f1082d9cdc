"""The one-pass fill frame carries the same per-load values as the
single-purpose fill reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import spark_rows
from lanewise.plans import fill
from lanewise.sources.tables import Sources


def test_fill_frame_matches_reports(spark, data_root):
    s = Sources(spark, f"{data_root}/sf0.01")
    frame = fill.fill_lines(s.delivery_lines, s.truck_plans, s.vehicles, s.tenders, lowest_stage_only=False).cache()
    tp = fill.truck_plan(s.truck_plans, s.vehicles)
    lq = fill.load_quantities(s.delivery_lines, tp)
    cols = ["load_id", "shipped_weight", "shipped_volume", "planned_weight", "planned_volume", "status"]
    assert spark_rows(frame.select(*cols).distinct()) == spark_rows(lq.select(*cols))
    cap = fill.vehicle_capacity(s.delivery_lines, tp)
    assert spark_rows(frame.select("load_id", "weight_capacity", "volume_capacity").distinct()) == spark_rows(cap)
    dens = fill.lane_density(lq, s.delivery_lines).select("load_id", "origin_zone", "load_density", "lane_density", "lane_class")
    assert spark_rows(frame.select(*dens.columns).distinct()) == spark_rows(dens)
    shares = fill.line_shares(s.delivery_lines)
    assert spark_rows(frame.select(*shares.columns)) == spark_rows(shares)
    low = frame.groupBy("load_id").agg(F.min("stage").alias("s"))
    lowest = fill.fill_lines(s.delivery_lines, s.truck_plans, s.vehicles, s.tenders)
    assert lowest.join(low, "load_id").where(F.col("stage") != F.col("s")).count() == 0
    assert lowest.select("load_id").distinct().count() == low.count()
