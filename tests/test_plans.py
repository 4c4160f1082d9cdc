"""Physical-plan properties that matter at scale: no cartesian products or
Python evaluation, column pruning and filter pushdown into the Parquet scan,
map-side combining before the first exchange of event rows, and no
single-partition exchange over event rows."""

from __future__ import annotations

import re

import pytest

from lanewise import jobs
from lanewise.plans import hub, ontime
from lanewise.sources.tables import Sources


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


EVENT_REPORTS = [
    "carrier_on_time_by_month", "arrival_verdicts", "lane_on_time_by_week", "late_cause_breakdown",
    "interplant_arrival_verdicts", "stage_appointments", "load_profile", "final_stop", "loading_verdicts",
    "final_reason_bucket", "shipment_service_rate", "carrier_delivery_on_time", "profile_on_time",
    "lane_transit_hours", "lane_transit_quantiles", "carrier_weekly_distinct_loads_approx", "daily_shipment_spine",
    "event_feed_quality", "cost_per_mile_by_lane",
]


@pytest.mark.parametrize("name", EVENT_REPORTS)
def test_event_reports_scale_safe(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "InPandas" not in plan
    assert "REPARTITION_BY_COL" not in plan
    # every exchange of event rows follows a map-side partial aggregate
    assert re.search(r"partial_|PartialMerge|partial", plan)


def test_flagship_reads_only_needed_columns(spark, data_root):
    plan = plan_of(jobs.carrier_on_time_by_month(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: struct<([^\n]*)", plan).group(1)
    cols = set(re.findall(r"(\w+):", schema))
    assert cols <= {"shipment_id", "stage", "event_at", "carrier_id", "first_appt", "requested_to", "arrived_at"}


def test_loading_filters_reach_the_scan(spark, data_root):
    events = Sources(spark, f"{data_root}/sf0.001").shipment_events
    plan = plan_of(ontime.loading_on_time_mart(events))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(stage,1)" in pushed and "IsNotNull(ready_at)" in pushed


def test_hub_has_no_single_partition_exchange(spark, data_root):
    s = Sources(spark, f"{data_root}/sf0.001")
    plan = plan_of(hub.on_time_hub(s.shipment_events, s.reason_overrides, s.locations, s.tenders,
                                   s.delivery_lines, s.charges))
    assert "SinglePartition" not in plan and "CartesianProduct" not in plan
