"""Values of hub and mart columns on small made-up rows."""

from __future__ import annotations

import pytest

from lanewise import jobs
from lanewise.operators import earliest_per_key
from lanewise.plans import fill, hub, marts
from lanewise.sources.schemas import schema_of
from lanewise.sources.tables import Sources


def test_earliest_row_per_key_puts_missing_times_first(spark):
    rows = spark.createDataFrame([("a", 2, "x"), ("a", None, "y"), ("b", 1, "z"), ("b", 1, "w"), ("b", 3, "v")], "k string, t int, v string")
    assert {r.k: r.v for r in earliest_per_key(rows, ["k"], ["t"], ["v"]).collect()} == {"a": "y", "b": "w"}


def test_lane_endpoints(spark):
    columns = ["origin_zone", "first_tender_zone", "origin_zone_name", "ship_point", "freight_class", "ship_to", "ship_to_name"]
    rows = [("SZ10", "Z9", " Plant A ", "S1", "customer", "2001", " Shop "), (" ", "SZ11", "Plant B", "S2", "interplant", "P7", " Site 7 "),
            (None, "Z12", "Zone", "S3", "customer", "2002", None), ("Z13", None, None, "S4", "interplant", "P8", None)]
    found = hub.lane_endpoints(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))).collect()
    assert [(r.lane_origin_zone, r.lane_origin, r.lane_destination) for r in found] == [
        ("SZ10", "Plant A", "2001"), ("SZ11", "Plant B", "Site 7"), ("Z12", "S3", "2002"), ("Z13", "S4", None)]


def test_customer_hierarchy_takes_the_greatest_name_of_each_level(spark):
    schema = schema_of("tenders")

    def tender(load, **known):
        return tuple((known | {"load_id": load}).get(name) for name in schema.names)

    rows = [tender("007", customer=" A", level3_name="x"), tender("7", customer="B ", level5_name="y"), tender("8")]
    found = {r.load_id: tuple(r)[1:] for r in marts.customer_hierarchy(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"7": ("B", "x", "y", None), "8": (None, None, None, None)}


def test_allocation_follows_each_lines_share(spark):
    schema = "weight_share double, volume_share double, planned_weight double, planned_volume double, shipped_weight double, shipped_volume double, load_cost double"
    rows = [(0.25, 0.5, 1000.0, 80.0, 900.0, 70.0, 400.0), (0.75, 0.5, 1000.0, 80.0, 900.0, 70.0, 400.0), (None, None, 1000.0, 80.0, 900.0, 70.0, 400.0)]
    found = [(r.alloc_planned_weight, r.alloc_planned_volume, r.alloc_shipped_weight, r.alloc_shipped_volume, r.alloc_load_cost)
             for r in fill.allocate_by_share(spark.createDataFrame(rows, schema)).collect()]
    assert found[0] == pytest.approx((250, 40, 225, 35, 100)) and found[1] == pytest.approx((750, 40, 675, 35, 300))
    assert set(found[2]) == {None}


def test_interplant_mart_has_the_loads_between_sites(spark, data_root):
    root = f"{data_root}/sf0.001"
    mart = jobs.interplant_on_time_mart(spark, root).collect()
    between = {r[0].strip().lstrip("0") for r in Sources(spark, root).shipment_events.where("ship_to LIKE 'P%'").select("shipment_id").collect()}
    assert mart and {r.load_id for r in mart} <= between
    assert all(r.ship_to.startswith("P") for r in mart)
    labelled = [r for r in mart if r.lane_label]
    assert all(" - " in r.lane_label and not r.lane_label.startswith(" - ") for r in labelled)
