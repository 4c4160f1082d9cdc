"""Reporting tables: the on-time hub and its customer and interplant marts,
the fill hub and its per-load roll-up, contract versus actual, and the weekly
network scorecards.

Each table is assembled from per-key frames that were reduced to their grain
first (per load, per load and stage, per order and load, per week and lane),
so joins never multiply rows and no ``max``/``distinct`` repair is needed
afterwards.  Dimension tables that do not grow with volume (locations,
vehicles) are broadcast after a size check, which also keeps joins on a hot
ship-to or lane balanced.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.numbers import annualize
from lanewise.functions.text import load_key, upper_trimmed
from lanewise.operators.joins import broadcast_if_small
from lanewise.operators.aggregates import collapse_max
from lanewise.operators.relational import project_rename, unpivot_columns
from lanewise.plans import contracts, fill
from lanewise.plans.events import stage_verdicts
from lanewise.plans.hub import (
    BU_COLUMNS,
    customer_on_time_mart,
    interplant_on_time_mart,
    on_time_hub,
    ship_to_attributes,
)
from lanewise.plans.tenders import distinct_tenders

# The on-time hub and its marts are built in lanewise.plans.hub; they are
# listed here with the other reporting tables.
__all__ = [
    "on_time_hub", "customer_on_time_mart", "interplant_on_time_mart", "fill_hub", "fill_by_load_mart",
    "unit_costs", "customer_hierarchy", "contract_vs_actual_mart", "summary_week_days", "weekly_delivery",
    "weekly_loading", "weekly_fill", "scorecard_by_tender", "scorecard_by_delivery", "tender_business_units",
]



def customer_hierarchy(tenders: DataFrame) -> DataFrame:
    """Per load: customer and hierarchy levels from its tenders (greatest value)."""
    levels = ("customer", "level3_name", "level5_name", "level12_name")
    names = project_rename(tenders, {"load_id": load_key("load_id")} | {level: F.trim(level) for level in levels})
    return collapse_max(names, ["load_id"])


# ---------------------------------------------------------------------------
# Fill hub and per-load roll-up
# ---------------------------------------------------------------------------


def fill_hub(lines: DataFrame, plans: DataFrame, vehicles: DataFrame, tenders: DataFrame,
             locations: DataFrame, listed_origins: DataFrame | None = None, consts: fill.FillConstants = fill.DEFAULTS,
             order_links: DataFrame | None = None) -> DataFrame:
    """Distinct delivery lines of each load's lowest stage with plan, capacity,
    density, shares, space loss, fill buckets, allocation, costs, customer
    hierarchy and key-account flag.  Only loads with a positive priority
    (a known load builder plan or shipped quantity) are meaningful; lines are kept whole."""
    frame = fill.fill_lines(lines, plans, vehicles, tenders, listed_origins, consts, lowest_stage_only=True,
                            order_links=order_links)
    frame = fill.fill_opportunity(frame, consts)
    frame = fill.space_loss(frame, consts)
    frame = fill.allocate_by_share(frame)
    hier = customer_hierarchy(tenders)
    st = broadcast_if_small(ship_to_attributes(locations).select("ship_to", "key_account", "channel_name"))
    return frame.join(hier, "load_id", "left").withColumn("ship_to", F.trim("ship_to")).join(st, "ship_to", "left")


FILL_SUM_COLUMNS = [
    "gross_weight", "net_weight", "gross_volume", "net_volume",
    "floor_full_amt", "increment_amt", "segment_amt", "last_truck_amt", "cut_amt", "unplanned_amt",
    "fill_opportunity_amt", "pallet_impact_amt", "operating_space_amt", "case_impact_amt", "density_gap_amt",
    "alloc_planned_weight", "alloc_planned_volume", "alloc_shipped_weight", "alloc_shipped_volume", "alloc_load_cost",
]
FILL_MAX_COLUMNS = [
    "shipment_id", "ship_point", "origin_zone", "ship_to", "carrier_id", "ship_date", "lane_class", "load_density",
    "lane_density", "weight_capacity", "volume_capacity", "planned_weight", "planned_volume", "shipped_weight",
    "shipped_volume", "status", "load_cost", "customer", "channel_name", "key_account",
]


def unit_costs(costs: DataFrame) -> DataFrame:
    """Booked units and cost per load and business unit; repeated rows count once."""
    return costs.distinct().groupBy(load_key("load_id").alias("load_id"), upper_trimmed("business_unit").alias("business_unit")).agg(
        F.sum("units").alias("units"), F.sum("total_cost").alias("unit_cost"), F.max("step_factor").alias("step_factor"),
        F.max("distance").alias("distance"))


def fill_by_load_mart(hub: DataFrame, costs: DataFrame) -> DataFrame:
    """Per load and business unit: sums of line quantities, buckets and
    allocations, distinct sums of pallets and floor positions (equal values
    count once, a kept business definition), greatest of other attributes, and
    the unit cost."""
    hub = hub.withColumn("business_unit", upper_trimmed("business_unit"))
    out = hub.groupBy("load_id", "business_unit").agg(
        *[F.sum(c).alias(c) for c in FILL_SUM_COLUMNS],
        F.sum_distinct("pallets").alias("pallets"),
        F.sum_distinct("floor_positions").alias("floor_positions"),
        F.count(F.lit(1)).alias("line_count"),
        *[F.max(c).alias(c) for c in FILL_MAX_COLUMNS],
    )
    return out.join(costs, ["load_id", "business_unit"], "left")


# ---------------------------------------------------------------------------
# Contract versus actual
# ---------------------------------------------------------------------------


def contract_vs_actual_mart(tariffs: DataFrame, tenders: DataFrame, as_of: date) -> DataFrame:
    """Active contract lanes full-joined to accepted loads per origin zone,
    destination, carrier and service, so unused contracts and uncontracted
    loads both appear.  Actual values win in the merged keys.  Adds the
    customer, schedule class (A when the rate code starts with A, else B/C),
    annual award and award gap, and auction share."""
    gap = contracts.award_gap_rows(contracts.active_tariffs(tariffs, as_of))
    contract = gap.groupBy("origin_zone", "dest_code", "carrier_id", "service").agg(
        F.max("origin_site").alias("origin_site"), F.max("carrier_name").alias("contract_carrier_name"),
        F.max("rate_code").alias("rate_code"), F.max("allocation_type").alias("allocation_type"),
        F.sum("award").alias("contract_award"), F.sum("annual_award").alias("annual_award"),
        F.min("award_gap").alias("award_gap"),
    )
    acc = contracts.accepted_loads(tenders, as_of)
    t = distinct_tenders(tenders)
    load_attrs = t.groupBy("load_id").agg(
        F.max(F.trim("customer")).alias("customer"),
        F.bool_or(F.coalesce(upper_trimmed("auction") == "YES", F.lit(False))).alias("auction_load"),
    )
    actual = acc.join(load_attrs, "load_id", "left").groupBy(
        "origin_zone", F.col("contract_dest").alias("dest_code"), "carrier_id", "service"
    ).agg(
        F.count_distinct("load_id").alias("shipped_loads"),
        F.count_distinct(F.when(F.col("auction_load"), F.col("load_id"))).alias("auction_loads"),
        F.sum("total_cost").alias("actual_cost"), F.max("weekly_award").alias("actual_weekly_award"),
        F.max("customer").alias("customer"), F.max("goods_issue").alias("last_goods_issue"),
    )
    keys = ["origin_zone", "dest_code", "carrier_id", "service"]
    a = actual.select(*[F.col(k).alias(f"a_{k}") for k in keys], *[c for c in actual.columns if c not in keys])
    c = contract.select(*[F.col(k).alias(f"c_{k}") for k in keys], *[x for x in contract.columns if x not in keys])
    cond = [a[f"a_{k}"] == c[f"c_{k}"] for k in keys]
    joined = a.join(c, cond, "full")
    merged = {k: F.coalesce(F.col(f"a_{k}"), F.col(f"c_{k}")) for k in keys}
    out = joined.withColumns({
        **merged,
        "coverage": F.when(F.col("a_carrier_id").isNull(), F.lit("unused_contract"))
        .when(F.col("c_carrier_id").isNull(), F.lit("uncontracted")).otherwise(F.lit("contracted")),
        "schedule_class": F.when(F.col("rate_code").startswith("A"), F.lit("A")).when(
            F.col("rate_code").isNotNull(), F.lit("B/C")),
        "auction_share": F.when(F.col("shipped_loads") > 0, F.col("auction_loads") / F.col("shipped_loads")),
        "lane": F.concat(merged["origin_zone"], F.lit("-"), merged["dest_code"]),
        "annual_actual_award": annualize(F.col("actual_weekly_award"), F.lit("Weekly")),
    })
    return out.drop(*[f"a_{k}" for k in keys], *[f"c_{k}" for k in keys])


# ---------------------------------------------------------------------------
# Weekly network scorecards
# ---------------------------------------------------------------------------


def summary_week_days(summary: DataFrame) -> DataFrame:
    """Every day of every tender-summary week mapped to its week start.

    Summary weeks are matched by the seven days they cover rather than by a
    calendar rule, so weeks that start on any weekday line up.  The frame is
    bounded by the number of weeks times seven.
    """
    weeks = summary.select("week_start").where(F.col("week_start").isNotNull()).distinct()
    return weeks.select("week_start", F.explode(F.sequence("week_start", F.date_add("week_start", 6))).alias("day"))


def weekly_delivery(events: DataFrame, days: DataFrame) -> DataFrame:
    """Per week, lane (origin zone, origin site, ship-to), carrier and service:
    distinct measurable, on-time and late loads, shipped loads, and the average
    carrier delivery score.

    Everything comes from one set of stage facts: the delivery score is a
    window over each load's stage rows, and loads are reduced to one row per
    week, lane, carrier and service before the weekly sums.
    """
    st = stage_verdicts(events)
    flag = F.coalesce((F.col("first_rows_arrived_max") <= F.col("first_rows_appt_max")).cast("int"), F.lit(0))
    load = Window.partitionBy("load_id")
    st = st.withColumns({
        "_score": F.try_divide(F.max(flag).over(load).cast("double"), F.max("stage").over(load)),
        "origin_id": F.max("origin_zone").over(load),
        "day": F.to_date("first_event_at"),
    })
    s = st.join(F.broadcast(days), "day")
    keys = ["week_start", "origin_id", "ship_point", "ship_to", "carrier_id", "service"]
    per_load = s.groupBy(*keys, "load_id").agg(
        F.max(F.col("verdict").isNotNull().cast("int")).alias("m"),
        F.max((F.col("verdict") == "on_time").cast("int")).alias("o"),
        F.max((F.col("verdict") == "late").cast("int")).alias("l"),
        F.max("_score").alias("score"),
    )
    return per_load.groupBy(*keys).agg(
        F.sum("m").alias("measurable_loads"), F.sum(F.coalesce("o", F.lit(0))).alias("on_time_loads"),
        F.sum(F.coalesce("l", F.lit(0))).alias("late_loads"), F.avg("score").alias("avg_delivery_score"),
        F.count(F.lit(1)).alias("shipped_loads"),
    )


def weekly_loading(loading: DataFrame, days: DataFrame) -> DataFrame:
    """Summed loading on-time and late counters per week, lane, carrier and
    service, from the loading mart with lanes (``loading_on_time_mart(..., with_lane=True)``)."""
    l = loading.withColumnRenamed("origin_zone", "origin_id").withColumn("day", F.to_date("event_at"))
    l = l.join(F.broadcast(days), "day")
    return l.groupBy("week_start", "origin_id", "ship_point", "ship_to", "carrier_id", "service").agg(
        F.sum("on_time").alias("loading_on_time"), F.sum("late").alias("loading_late"),
    )


def weekly_fill(by_load: DataFrame, days: DataFrame) -> DataFrame:
    """Summed fill measures per week, lane and carrier (averages for floor
    positions and pallet load)."""
    f = by_load.withColumn("day", F.col("ship_date")).join(F.broadcast(days), "day")
    return f.groupBy(
        "week_start", F.col("origin_zone").alias("origin_id"), "ship_point", "ship_to", F.trim("carrier_id").alias("carrier_id")
    ).agg(
        F.sum("fill_opportunity_amt").alias("fill_opportunity_amt"),
        F.sum("alloc_shipped_weight").alias("fill_shipped_weight"), F.sum("alloc_planned_weight").alias("fill_planned_weight"),
        F.avg("floor_positions").alias("avg_floor_positions"), F.avg("pallets").alias("avg_pallets"),
    )


def scorecard_by_tender(summary: DataFrame, delivery: DataFrame, loading: DataFrame, fill_w: DataFrame) -> DataFrame:
    """Weekly scorecard rows starting from the tender summary, with delivery,
    loading and fill measures left-joined on week, lane, carrier and service.
    Repeated summary rows count once."""
    s = summary.distinct().select(
        "week_start", F.trim("origin_id").alias("origin_id"), F.trim("origin_site").alias("ship_point"),
        F.trim("dest_site").alias("ship_to"), F.trim("carrier_id").alias("carrier_id"), F.trim("service").alias("service"),
        "carrier_name", "customer", "primary_carrier", "accepted", "rejected", "total", "weekly_award",
        "accept_rate", "reject_rate", "expected_volume", "total_cost",
    )
    k = ["week_start", "origin_id", "ship_point", "ship_to", "carrier_id", "service"]
    fk = ["week_start", "origin_id", "ship_point", "ship_to", "carrier_id"]
    return s.join(delivery, k, "left").join(loading, k, "left").join(fill_w, fk, "left")


def scorecard_by_delivery(summary: DataFrame, delivery: DataFrame, loading: DataFrame, fill_w: DataFrame,
                          locations: DataFrame) -> DataFrame:
    """Weekly scorecard rows starting from deliveries.

    Tender-summary rows are matched by origin zone first; deliveries left
    unmatched are retried by the origin's parent site.  A delivery row is
    emitted once, by the first match, and rows with no origin are dropped.
    Loading and fill measures are left-joined on week, lane, carrier and service.
    """
    tk = ["week_start", "ship_to", "carrier_id", "service"]
    t = summary.distinct().groupBy(
        "week_start", F.trim("origin_id").alias("origin_id"), F.trim("origin_site").alias("t_site"),
        F.trim("dest_site").alias("ship_to"), F.trim("carrier_id").alias("carrier_id"), F.trim("service").alias("service"),
    ).agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"), F.sum("total").alias("tendered"),
        F.avg("accept_rate").alias("avg_accept_rate"), F.max("weekly_award").alias("weekly_award"),
    )
    summed = [F.sum(c).alias(c) for c in ("accepted", "rejected", "tendered")] + [
        F.avg("avg_accept_rate").alias("avg_accept_rate"), F.max("weekly_award").alias("weekly_award")]
    d = delivery.where(F.col("origin_id").isNotNull() & (F.col("origin_id") != ""))
    # One row per origin, whatever number of sites it has, so that a delivery matches once.
    by_origin = t.groupBy(*tk, "origin_id").agg(*summed)
    first = d.join(by_origin, tk + ["origin_id"], "inner")
    rest = d.join(by_origin.select(*tk, "origin_id"), tk + ["origin_id"], "left_anti")
    by_site = t.groupBy(*tk, F.col("t_site").alias("ship_point")).agg(*summed)
    second = rest.join(by_site, tk + ["ship_point"], "left")
    rows = first.withColumn("match", F.lit("origin")).unionByName(
        second.withColumn("match", F.when(F.col("tendered").isNotNull(), F.lit("site")).otherwise(F.lit("none")))
    )
    k = ["week_start", "origin_id", "ship_point", "ship_to", "carrier_id", "service"]
    fk = ["week_start", "origin_id", "ship_point", "ship_to", "carrier_id"]
    return rows.join(loading, k, "left").join(fill_w, fk, "left")


# ---------------------------------------------------------------------------
# Dimension helpers
# ---------------------------------------------------------------------------


def tender_business_units(tenders: DataFrame) -> DataFrame:
    """One row per tender row and business unit (BU01..BU13), units NULL kept;
    repeated tender rows are kept."""
    t = tenders.select(
        load_key("load_id").alias("load_id"), upper_trimmed("event_type").alias("event_type"), "event_at",
        F.trim("carrier_id").alias("carrier_id"),
        *[F.col(c).alias(c[:4].upper()) for c in BU_COLUMNS],
    )
    return unpivot_columns(t, ["load_id", "event_type", "event_at", "carrier_id"],
                           [c[:4].upper() for c in BU_COLUMNS], "business_unit", "units")


UNPIVOT_BUSINESS_UNITS_SQL = """
SELECT regexp_replace(trim(load_id), '^0+', '') AS load_id, upper(trim(event_type)) AS event_type, event_at,
       trim(carrier_id) AS carrier_id, upper(substr(bu, 1, 4)) AS business_unit, units
FROM tenders UNPIVOT INCLUDE NULLS (units FOR bu IN (bu01_units, bu02_units, bu03_units, bu04_units, bu05_units,
     bu06_units, bu07_units, bu08_units, bu09_units, bu10_units, bu11_units, bu12_units, bu13_units))
"""
