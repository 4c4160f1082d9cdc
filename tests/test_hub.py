"""The single-shuffle on-time hub and mart agree with the single-purpose reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from lanewise.plans import hub, ontime
from lanewise.sources.tables import Sources


@pytest.fixture(scope="module")
def built(spark, data_root):
    s = Sources(spark, f"{data_root}/sf0.01")
    h = hub.on_time_hub(s.shipment_events, s.reason_overrides, s.locations, s.tenders, s.delivery_lines, s.charges)
    return s, h.cache()


def test_hub_keeps_every_valid_distinct_event(built):
    s, h = built
    assert h.count() == s.shipment_events.distinct().count()


def test_hub_stage_verdicts(built):
    s, h = built
    got = h.select("load_id", "stage", F.col("arrival_deadline").alias("deadline"), F.col("arrival_verdict").alias("verdict")).distinct()
    want = ontime.arrival_verdicts(s.shipment_events).select("load_id", "stage", "deadline", "verdict")
    assert spark_rows(got) == spark_rows(want)


def test_hub_order_buckets(built):
    s, h = built
    cols = ["order_id", "load_id", "original_bucket", "override_bucket", "override_reason", "final_bucket"]
    assert spark_rows(h.select(*cols).distinct()) == spark_rows(ontime.final_reason_bucket(s.shipment_events, s.reason_overrides).select(*cols))


def test_hub_load_facts(built):
    s, h = built
    ev = s.shipment_events
    got = h.select("load_id", "load_service", "stop_count", "latest_planned_end", "auction_flag", "loading_pct",
                   "loading_verdict", "interplant_verdict", "final_stage", "final_ship_to", "delivery_score",
                   "service_measurable").distinct()
    want = (ontime.load_profile(ev).drop("event_rows")
            .join(ontime.loading_verdicts(ev).withColumnRenamed("verdict", "loading_verdict"), "load_id")
            .join(ontime.interplant_arrival_verdicts(ev).withColumnRenamed("verdict", "interplant_verdict"), "load_id", "left")
            .join(ontime.final_stop(ev).drop("freight_class"), "load_id")
            .join(ontime.carrier_delivery_on_time(ev).select("load_id", "score"), "load_id")
            .join(ontime.shipment_service_rate(ev, s.reason_overrides).select("load_id", "measurable"), "load_id"))
    want = want.select("load_id", "service", "stop_count", "latest_planned_end", "auction", "loading_pct", "loading_verdict",
                       "interplant_verdict", "final_stage", "final_ship_to", "score", "measurable")
    assert spark_rows(got) == spark_rows(want)


def test_mart_rates_match_reports(built):
    s, h = built
    mart = hub.customer_on_time_mart(h)
    rates = mart.groupBy("load_id").agg(F.max("service_rate").alias("r"))
    want = ontime.shipment_service_rate(s.shipment_events, s.reason_overrides).select("load_id", "service_rate")
    joined = rates.join(want, "load_id")
    assert joined.where(~F.col("r").eqNullSafe(F.col("service_rate"))).count() == 0
    prof = mart.where(F.col("profile").isNotNull()).groupBy("load_id", "profile").agg(F.max("profile_rate").alias("v"))
    pw = ontime.profile_on_time(s.shipment_events)
    bad = prof.join(pw, ["load_id", "profile"]).where(~F.col("v").eqNullSafe(F.col("verdict").cast("double")))
    assert bad.count() == 0


def exchanges(plan):
    """All exchanges of a physical plan, each with the names of the columns it moves."""
    plan = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    if plan.nodeName() == "Exchange":
        yield {plan.output().apply(i).name() for i in range(plan.output().size())}
    for i in range(plan.children().size()):
        yield from exchanges(plan.children().apply(i))


def test_hub_moves_whole_events_for_their_load_only(spark, data_root, monkeypatch):
    """Without broadcasts, whole events are dealt out to remove repeats and by load, and never again."""
    monkeypatch.setattr(hub, "broadcast_if_small", lambda df: df)
    s = Sources(spark, f"{data_root}/odd")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = hub.events_by_load(s.shipment_events)
        facts = hub._with_load_facts(hub._with_order_facts(hub._with_stage_facts(rows), hub.load_overrides(s.shipment_events, s.reason_overrides)))
        plan = facts._jdf.queryExecution().executedPlan()
        text = plan.toString()
        moved = [columns for columns in exchanges(plan) if "delay_reason" in columns]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(moved) == 2
    assert text.count("REPARTITION_BY_COL") == 1
    assert "CartesianProduct" not in text and "BatchEvalPython" not in text


def windows(plan):
    """The column names that each window of a physical plan copies."""
    plan = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    if plan.nodeName() == "Window":
        yield {plan.output().apply(i).name() for i in range(plan.output().size())}
    for i in range(plan.children().size()):
        yield from windows(plan.children().apply(i))


def test_hub_windows_copy_other_columns_as_one(spark, data_root):
    s = Sources(spark, f"{data_root}/odd")
    plan = hub.on_time_hub(s.shipment_events, s.reason_overrides, s.locations, s.tenders, s.delivery_lines, s.charges)
    copied = list(windows(plan._jdf.queryExecution().executedPlan()))
    assert copied and not any("delay_reason" in columns for columns in copied)


def test_hub_facts_copy_events_once_for_each_kind_of_group(spark, data_root):
    """One window by stage, one by order and one by load."""
    s = Sources(spark, f"{data_root}/odd")
    rows = hub.events_by_load(s.shipment_events)
    facts = hub._with_load_facts(hub._with_order_facts(hub._with_stage_facts(rows), hub.load_overrides(s.shipment_events, s.reason_overrides)))
    assert len(list(windows(facts._jdf.queryExecution().executedPlan()))) == 3


def test_values_of_a_groups_first_and_last_rows(spark):
    rows = [("a", 1, None), ("a", 1, 5), ("a", 1, 7), ("a", 2, 9), ("a", 3, None), ("a", None, 99),  # values tie, or are missing
            ("b", 1, None), ("b", 2, 4), ("b", 2, 6), ("c", None, 8)]
    df = spark.createDataFrame(rows, "load_id string, day int, v int").withColumn(
        "event_at", F.expr("TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(day)"))
    found = df.select("load_id", hub._least_at_first(F.col("v"), hub._by()), hub._greatest_at_first(F.col("v"), hub._by()),
                      hub._greatest_at_last(F.col("v"), hub._by()), hub._greatest_at_last(F.col("v"), hub._by(), "day < 3")).distinct()
    assert {tuple(row) for row in found.collect()} == {("a", 5, 7, None, 9), ("b", None, None, 6, 6), ("c", None, None, None, None)}
