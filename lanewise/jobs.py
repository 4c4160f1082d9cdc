"""One function per report, taking ``(spark, data_root)``.

Each function reads the source tables it needs from ``data_root`` (one
Parquet file per table), runs the report and returns its DataFrame.  Reports
that are published as tables write a new version under the session's
warehouse (see :func:`lanewise.session.output_location`) and return the rows
read back from it.  The reporting date of every date-dependent report is a
keyword argument.
"""

from __future__ import annotations

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lanewise import refresh
from lanewise.plans import audit, backhaul, billing
from lanewise.plans import charges as charges_plan
from lanewise.plans import contracts as contracts_plan
from lanewise.plans import carrier as carrier_plan
from lanewise.plans import fill as fill_plan
from lanewise.plans import loads as loads_plan
from lanewise.plans import marts as marts_plan
from lanewise.plans import ontime
from lanewise.plans import risk as risk_plan
from lanewise.plans.events import conform_events
from lanewise.refresh import Refresh
from lanewise.session import output_location
from lanewise.sources import sinks
from lanewise.sources.tables import Sources, current_locations as _current_locations, listed_origins

# The reporting date used when a caller does not pass one.
DEFAULT_AS_OF = date(2024, 12, 31)
# The time, in UTC, that a full refresh carries when a caller does not pass one.
DEFAULT_RUN_AT = datetime(2025, 1, 1)


def _src(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


def _publish(spark: SparkSession, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    return sinks.publish_table(df, output_location(spark, name), partition_by=partition_by)


# --- on-time -------------------------------------------------------------------


def carrier_on_time_by_month(spark: SparkSession, root: str) -> DataFrame:
    return ontime.carrier_on_time_by_month(_src(spark, root).shipment_events)


def arrival_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return ontime.arrival_verdicts(_src(spark, root).shipment_events)


def lane_on_time_by_week(spark: SparkSession, root: str) -> DataFrame:
    return ontime.lane_on_time_by_week(_src(spark, root).shipment_events)


def late_cause_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return ontime.late_cause_breakdown(_src(spark, root).shipment_events)


def interplant_arrival_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return ontime.interplant_arrival_verdicts(_src(spark, root).shipment_events)


def stage_appointments(spark: SparkSession, root: str) -> DataFrame:
    return ontime.stage_appointments(_src(spark, root).shipment_events)


def load_profile(spark: SparkSession, root: str) -> DataFrame:
    return ontime.load_profile(_src(spark, root).shipment_events)


def final_stop(spark: SparkSession, root: str) -> DataFrame:
    return ontime.final_stop(_src(spark, root).shipment_events)


def loading_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return ontime.loading_verdicts(_src(spark, root).shipment_events)


def loading_on_time_mart(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, DEFAULT_AS_OF).publish("loading_on_time_mart")


def final_reason_bucket(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return ontime.final_reason_bucket(s.shipment_events, s.reason_overrides)


def shipment_service_rate(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return ontime.shipment_service_rate(s.shipment_events, s.reason_overrides)


def carrier_delivery_on_time(spark: SparkSession, root: str) -> DataFrame:
    return ontime.carrier_delivery_on_time(_src(spark, root).shipment_events)


def profile_on_time(spark: SparkSession, root: str) -> DataFrame:
    return ontime.profile_on_time(_src(spark, root).shipment_events)


def lane_transit_hours(spark: SparkSession, root: str) -> DataFrame:
    return ontime.lane_transit_hours(_src(spark, root).shipment_events)


def lane_transit_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ontime.lane_transit_quantiles(_src(spark, root).shipment_events)


def carrier_weekly_distinct_loads_approx(spark: SparkSession, root: str) -> DataFrame:
    return ontime.carrier_weekly_distinct_loads_approx(_src(spark, root).shipment_events)


def daily_shipment_spine(spark: SparkSession, root: str) -> DataFrame:
    return ontime.daily_shipment_spine(_src(spark, root).shipment_events)


def event_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    return ontime.event_feed_quality(_src(spark, root).shipment_events)


def shipment_events_conform(spark: SparkSession, root: str) -> DataFrame:
    from lanewise.functions.dates import month_start
    from pyspark.sql import functions as F

    conformed = conform_events(_src(spark, root).shipment_events)
    staged = conformed.withColumn("ship_month", month_start(F.col("ship_at")))
    out = _publish(spark, "shipment_events_conform", staged, partition_by=["ship_month"])
    return out.select(*conformed.columns)


def consolidation_chains(spark: SparkSession, root: str) -> DataFrame:
    return loads_plan.consolidation_chains(_src(spark, root).shipment_events)


def events_retention_purge(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    # A catalog may forget tables whose files remain, so each run stores its own.
    table = f"shipment_events_by_month_{uuid4().hex}"
    return loads_plan.events_retention_purge(_src(spark, root).shipment_events, table, as_of)


# --- freight cost -----------------------------------------------------------------


def suspected_double_billing(spark: SparkSession, root: str) -> DataFrame:
    return audit.suspected_double_billing(_src(spark, root).charges)


def business_unit_cost_check(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return audit.business_unit_cost_check(s.unit_costs, s.charges)


def tender_depth_by_lane(spark: SparkSession, root: str) -> DataFrame:
    return audit.tender_depth_by_lane(_src(spark, root).tenders)


def customer_channel(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return audit.customer_channel(s.shipment_events, s.customer_rules, s.locations)


def freight_audit_mart(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, DEFAULT_AS_OF).publish("freight_audit_mart")


def spot_share_by_lane_month(spark: SparkSession, root: str) -> DataFrame:
    return charges_plan.spot_share_by_lane_month(_src(spark, root).charges)


def top_lanes_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return charges_plan.top_lanes_by_spend(_src(spark, root).charges)


def cost_per_mile_by_lane(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return charges_plan.cost_per_mile_by_lane(s.charges, s.shipment_events)


def charge_vs_tender_cost_variance(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return charges_plan.charge_vs_tender_cost_variance(s.tenders, s.charges)


def loads_missing_charges(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, root)
    return charges_plan.loads_missing_charges(s.tenders, s.charges, as_of)


# --- contract coverage -------------------------------------------------------------


def active_tariffs(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return contracts_plan.active_tariffs(_src(spark, root).tariffs, as_of)


def accepted_loads(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return contracts_plan.accepted_loads(_src(spark, root).tenders, as_of)


def award_gap(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return contracts_plan.award_gap(contracts_plan.active_tariffs(_src(spark, root).tariffs, as_of))


def award_by_postal_code(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, root)
    return contracts_plan.award_by_postal_code(s.tariffs, s.tenders, as_of)


def uncontracted_loads(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, root)
    return contracts_plan.uncontracted_loads(
        contracts_plan.accepted_loads(s.tenders, as_of), contracts_plan.active_tariffs(s.tariffs, as_of)
    )


def unused_contract_lanes(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, root)
    return contracts_plan.unused_contract_lanes(
        contracts_plan.active_tariffs(s.tariffs, as_of), contracts_plan.accepted_loads(s.tenders, as_of)
    )


def tariff_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return contracts_plan.tariff_snapshot_changes(_src(spark, root).tariffs)


def carrier_sourcing_flags(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return contracts_plan.carrier_sourcing_flags(s.tenders, s.charges)


def contract_vs_actual_mart(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return Refresh(spark, root, as_of).publish("contract_vs_actual_mart")


# --- carrier tendering -------------------------------------------------------------


def carrier_lane_mart(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, DEFAULT_AS_OF).publish("carrier_lane_mart")


def carrier_shipment_mart(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, DEFAULT_AS_OF).publish("carrier_shipment_mart")


def tender_acceptance_by_carrier_week(spark: SparkSession, root: str) -> DataFrame:
    return carrier_plan.tender_acceptance_by_carrier_week(_src(spark, root).tenders)


# --- truck fill ------------------------------------------------------------------------


def truck_plan(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return fill_plan.truck_plan(s.truck_plans, s.vehicles)


def load_quantities(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return fill_plan.load_quantities(s.delivery_lines, fill_plan.truck_plan(s.truck_plans, s.vehicles))


def vehicle_capacity(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return fill_plan.vehicle_capacity(s.delivery_lines, fill_plan.truck_plan(s.truck_plans, s.vehicles))


def lane_density(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    lq = fill_plan.load_quantities(s.delivery_lines, fill_plan.truck_plan(s.truck_plans, s.vehicles))
    return fill_plan.lane_density(lq, s.delivery_lines)


def line_shares(spark: SparkSession, root: str) -> DataFrame:
    return fill_plan.line_shares(_src(spark, root).delivery_lines)


def fill_opportunity(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    frame = fill_plan.fill_lines(s.delivery_lines, s.truck_plans, s.vehicles, s.tenders, listed_origins(s.parameters), lowest_stage_only=False)
    return fill_plan.fill_opportunity(frame).select(
        "shipment_id", "stage", "delivery_id", "item", "load_id", "lane_class",
        "floor_full_amt", "increment_amt", "segment_amt", "last_truck_amt", "cut_amt", "unplanned_amt",
        "fill_opportunity_amt",
    )


def space_loss(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    frame = fill_plan.fill_lines(s.delivery_lines, s.truck_plans, s.vehicles, s.tenders, lowest_stage_only=False)
    return fill_plan.space_loss(frame).select(
        "shipment_id", "stage", "delivery_id", "item", "load_id", "pallets_est", "pallet_load",
        "pallet_impact_pct", "pallet_impact_amt", "operating_space_pct", "operating_space_amt",
        "net_fill_rate", "case_impact_amt", "net_density", "max_net_volume", "density_gap_pct", "density_gap_amt",
    )


def allocate_by_share(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    frame = fill_plan.fill_lines(s.delivery_lines, s.truck_plans, s.vehicles, s.tenders, lowest_stage_only=False)
    return fill_plan.allocate_by_share(frame).select(
        "shipment_id", "stage", "delivery_id", "item", "load_id", "business_unit", "weight_share", "volume_share",
        "alloc_planned_weight", "alloc_planned_volume", "alloc_shipped_weight", "alloc_shipped_volume",
        "alloc_load_cost",
    )


# --- reporting hubs and marts --------------------------------------------------------


def on_time_hub(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, DEFAULT_AS_OF).publish("on_time_hub")


def customer_on_time_mart(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, DEFAULT_AS_OF).publish("customer_on_time_mart")


def interplant_on_time_mart(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, DEFAULT_AS_OF).publish("interplant_on_time_mart")


def fill_hub(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, DEFAULT_AS_OF).publish("fill_hub")


def fill_by_load_mart(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, DEFAULT_AS_OF).publish("fill_by_load_mart")


def scorecard_by_tender(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, DEFAULT_AS_OF).publish("scorecard_by_tender")


def scorecard_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    return Refresh(spark, root, DEFAULT_AS_OF).publish("scorecard_by_delivery")


def hub_stage_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Save the steps behind the on-time hub as tables, and list every column's completeness."""
    s = _src(spark, root)
    steps = {
        "shipment_events_conform": conform_events(s.shipment_events),
        "stage_appointments": ontime.stage_appointments(s.shipment_events),
        "arrival_verdicts": ontime.arrival_verdicts(s.shipment_events),
        "load_profile": ontime.load_profile(s.shipment_events),
        "final_reason_bucket": ontime.final_reason_bucket(s.shipment_events, s.reason_overrides),
    }
    rows = []
    for name, step in steps.items():
        _, n, nulls = sinks.snapshot_stage(step, output_location(spark, f"{name}_debug"))
        rows += [(f"{name}_debug", column, n, missing) for column, missing in nulls.items()]
    return spark.createDataFrame(rows, "table_name string, column_name string, row_count bigint, null_count bigint")


def reporting_refresh(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, run_at: datetime = DEFAULT_RUN_AT) -> DataFrame:
    return refresh.reporting_refresh(spark, root, as_of, run_at)


def late_arrival_risk(spark: SparkSession, root: str) -> DataFrame:
    return risk_plan.late_arrival_risk(_src(spark, root).shipment_events)


# --- sources, dimensions and sinks -------------------------------------------------------


def current_locations(spark: SparkSession, root: str, channel_id: str | None = None) -> DataFrame:
    return _current_locations(_src(spark, root).locations, channel_id)


def clean_location_text(spark: SparkSession, root: str) -> DataFrame:
    from lanewise.operators.relational import clean_strings

    return clean_strings(_src(spark, root).locations)


def affix_vehicle_columns(spark: SparkSession, root: str) -> DataFrame:
    from lanewise.operators.relational import affix_columns

    return affix_columns(_src(spark, root).vehicles, prefix="VEH", keep=["truck_type"])


def unpivot_business_units(spark: SparkSession, root: str) -> DataFrame:
    return marts_plan.tender_business_units(_src(spark, root).tenders)


def parameter_scan(spark: SparkSession, root: str, group: str | None = None) -> DataFrame:
    from lanewise.sources.tables import parameter_rows

    return parameter_rows(_src(spark, root).parameters, group, group_col="param_group")


def service_code_map_append(spark: SparkSession, root: str) -> DataFrame:
    from lanewise.sources.codemap import append_code_map, service_code_pairs

    return append_code_map(spark, service_code_pairs(_src(spark, root).tenders),
                           output_location(spark, "service_code_map", root))


def landing_charges_upsert(spark: SparkSession, root: str) -> DataFrame:
    from lanewise.sources import landing

    s = _src(spark, root)
    parsed = landing.parse_landing_lines(s.landing_lines)
    sinks.publish_table(landing.rejected_lines(parsed), output_location(spark, "charges_quarantine"))
    merged = landing.upsert_latest(landing.charges_target(s.charges), landing.accepted_lines(parsed))
    return _publish(spark, "charges", merged)


def landing_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    from lanewise.streaming.ingest import landing_stream_ingest as run

    return run(spark, root, _src(spark, root).charges, output_location(spark, "charges_stream", root))


def live_load_status(spark: SparkSession, root: str) -> DataFrame:
    from lanewise.streaming.ingest import live_load_status as run

    return run(spark, root, output_location(spark, "live_load_status", root))


def tender_stream_weekly_acceptance(spark: SparkSession, root: str) -> DataFrame:
    from lanewise.streaming.ingest import tender_stream_weekly_acceptance as run

    return run(spark, root, output_location(spark, "tender_stream_weekly_acceptance", root))


def pickup_dwell_by_site(spark: SparkSession, root: str) -> DataFrame:
    return ontime.pickup_dwell_by_site(_src(spark, root).shipment_events)


def dock_occupancy_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ontime.dock_occupancy_by_day(_src(spark, root).shipment_events)


def month_end_accruals(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, root)
    return billing.month_end_accruals(s.tenders, s.charges, as_of)


def contract_rate_audit(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return billing.contract_rate_audit(s.tenders, s.tariffs, s.charges)


def routing_guide_leakage(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, root)
    return contracts_plan.routing_guide_leakage(s.tariffs, s.tenders, as_of)


def eta_delay_alerts(spark: SparkSession, root: str) -> DataFrame:
    from lanewise.streaming.ingest import eta_delay_alerts as run

    return run(spark, root, output_location(spark, "eta_delay_alerts", root))


def backhaul_pairs(spark: SparkSession, root: str) -> DataFrame:
    return backhaul.backhaul_pairs(_src(spark, root).shipment_events)
