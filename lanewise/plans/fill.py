"""Truck fill: truck plans, load quantities, capacity, density, line shares,
space loss, priced fill buckets and share-based allocation.

Every per-load frame is keyed by the normalized ``load_id`` and has one row per
load, so the line-level table is a chain of joins on one key: Spark hashes the
line side once and reuses that partitioning for each following join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.numbers import clamp_min
from lanewise.functions.text import load_key
from lanewise.operators.joins import broadcast_if_small, join_membership_flag, spread_null_key
from lanewise.operators.windows import PACKED, latest_per_key, pack_columns, unpack_columns
from lanewise.plans.tenders import accepted_last_rows, distinct_tenders


@dataclass(frozen=True)
class FillConstants:
    """Capacity and space constants of the fill model (pounds, cubic feet)."""

    heavy_condition_weight: float = 43500.0   # ship condition 14
    standard_condition_weight: float = 45500.0  # ship condition 10
    trailer_volume: float = 3533.0
    weight_margin: float = 1000.0
    default_standard_weight: float = 44500.0
    default_slots: float = 29.9999
    density_threshold: float = 13.1
    pallet_tare_weight: float = 66.0
    pallet_volume: float = 6.22222
    pallet_volume_net: float = 6.222222
    cube_for_fraction: float = 3950.0
    cube_for_amount: float = 3948.0
    operating_space: float = 0.11
    max_gross_for_net: float = 45500.0
    min_max_net_volume: float = 3128.0


DEFAULTS = FillConstants()


# ---------------------------------------------------------------------------
# Plans and quantities
# ---------------------------------------------------------------------------


def vehicle_weights(vehicles: DataFrame) -> DataFrame:
    """One row per trimmed truck type with the greatest listed max weight."""
    return vehicles.groupBy(F.trim("truck_type").alias("truck_type")).agg(F.max("max_weight").alias("vehicle_max_weight"))


def truck_plan(plans: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The newest truck-plan release per order, summed over its plan lines, with
    the planned vehicle's weight capacity.

    Orders whose release has no truck type, or one unknown to ``vehicles``, are
    dropped.  The vehicle list does not grow with volume and is broadcast after
    its size is checked.
    """
    tp = plans.distinct().withColumn("order_id", F.trim("order_id"))
    releases = tp.groupBy("order_id", "tour_id", "released").agg(
        F.sum("pallets").alias("pallets"), F.sum("pallet_spots").alias("pallet_spots"),
        F.sum("gross_weight").alias("gross_weight"), F.sum("gross_volume").alias("gross_volume"),
        F.max(F.trim("truck_type")).alias("truck_type"),
    )
    newest = latest_per_key(releases, ["order_id"], ["released", "tour_id"])
    veh = broadcast_if_small(vehicle_weights(vehicles))
    return newest.join(veh, "truck_type").select(
        "order_id", "tour_id", "released", "truck_type", "pallets", "pallet_spots", "gross_weight", "gross_volume",
        "vehicle_max_weight",
    )


TRUCK_PLAN_SQL = """
WITH t AS (SELECT DISTINCT * FROM truck_plans),
r AS (SELECT trim(order_id) AS order_id, tour_id, released, sum(pallets) AS pallets, sum(pallet_spots) AS pallet_spots,
             sum(gross_weight) AS gross_weight, sum(gross_volume) AS gross_volume, max(trim(truck_type)) AS truck_type
      FROM t GROUP BY trim(order_id), tour_id, released),
n AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY released DESC, tour_id DESC) = 1),
v AS (SELECT trim(truck_type) AS truck_type, max(max_weight) AS vehicle_max_weight FROM vehicles GROUP BY 1)
SELECT order_id, tour_id, released, n.truck_type, pallets, pallet_spots, gross_weight, gross_volume, vehicle_max_weight
FROM n JOIN v ON n.truck_type = v.truck_type
"""


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Delivery lines with exact repeats removed and the normalized ``load_id``."""
    return lines.distinct().withColumn("load_id", load_key("shipment_id"))


def load_quantities(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Shipped and planned gross weight and volume per load, and the plan status.

    Shipped: the greatest value per (load, delivery, item, material), which
    removes stage repeats, summed.  Planned: per line the truck-plan total of
    its order when present, else the line's own plan; the greatest per
    delivery, summed over the load's deliveries.
    """
    dl = distinct_lines(lines)
    shipped = dl.groupBy("load_id", F.trim("delivery_id").alias("d"), "item", F.trim("material").alias("m")).agg(
        F.max("gross_weight").alias("w"), F.max("gross_volume").alias("v")
    ).groupBy("load_id").agg(F.sum("w").alias("shipped_weight"), F.sum("v").alias("shipped_volume"))
    p = plan.select(F.col("order_id").alias("_o"), F.col("gross_weight").alias("_pw"), F.col("gross_volume").alias("_pv"))
    oid = spread_null_key(F.trim(dl["order_id"]), dl["shipment_id"], dl["delivery_id"], dl["item"])
    with_plan = dl.join(p, oid == p["_o"], "left")
    planned = with_plan.groupBy("load_id", F.trim("delivery_id").alias("d")).agg(
        F.max(F.coalesce("_pw", "planned_gross_weight")).alias("w"),
        F.max(F.coalesce("_pv", "planned_gross_volume")).alias("v"),
    ).groupBy("load_id").agg(F.sum("w").alias("planned_weight"), F.sum("v").alias("planned_volume"))
    out = shipped.join(planned, "load_id", "full")
    return out.select(
        "load_id", "shipped_weight", "shipped_volume", "planned_weight", "planned_volume",
        F.when(F.col("planned_weight").isNull(), F.lit("Ordered")).otherwise(F.lit("Shipped")).alias("status"),
    )


def vehicle_capacity(lines: DataFrame, plan: DataFrame, consts: FillConstants = DEFAULTS) -> DataFrame:
    """Weight and volume capacity of each load's truck: the planned vehicle's,
    else by ship condition, else the lines' greatest max weight."""
    dl = lines.select(load_key("shipment_id").alias("load_id"), F.trim("order_id").alias("order_id"),
                      F.trim("ship_condition").alias("sc"), "max_weight")
    per_load = dl.groupBy("load_id").agg(
        F.bool_or(F.coalesce(F.col("sc") == "14", F.lit(False))).alias("_c14"),
        F.bool_or(F.coalesce(F.col("sc") == "10", F.lit(False))).alias("_c10"),
        F.max("max_weight").alias("_line_max"),
    )
    orders = dl.select("load_id", "order_id").distinct()
    veh = orders.join(plan.select("order_id", "vehicle_max_weight"), "order_id").groupBy("load_id").agg(
        F.max("vehicle_max_weight").alias("_veh")
    )
    out = per_load.join(veh, "load_id", "left")
    weight = (
        F.when(F.col("_veh").isNotNull(), F.col("_veh"))
        .when(F.col("_c14"), F.lit(consts.heavy_condition_weight))
        .when(F.col("_c10"), F.lit(consts.standard_condition_weight))
        .otherwise(F.col("_line_max"))
    )
    return out.select("load_id", weight.cast("double").alias("weight_capacity"),
                      F.lit(consts.trailer_volume).cast("double").alias("volume_capacity"))


def lane_density(quantities: DataFrame, lines: DataFrame, consts: FillConstants = DEFAULTS) -> DataFrame:
    """Load density, lane density and the lane's light/dense class.

    Lane density is the ratio of sums over the lane's loads with a known origin
    and both quantities, each load once; it is aggregated per lane and joined
    back, so a hot lane costs one partial aggregate per task.
    """
    lane = lines.groupBy(load_key("shipment_id").alias("load_id")).agg(
        F.max(F.trim("origin_zone")).alias("origin_zone"), F.max(F.trim("ship_to")).alias("ship_to")
    )
    q = quantities.select("load_id", "shipped_weight", "shipped_volume").join(lane, "load_id", "left")
    load_density = F.when(F.col("shipped_volume") != 0, F.col("shipped_weight") / F.col("shipped_volume"))
    q = q.withColumn("load_density", load_density)
    usable = q.where(F.col("origin_zone").isNotNull() & F.col("shipped_weight").isNotNull() & F.col("shipped_volume").isNotNull())
    lanes = usable.groupBy("origin_zone", "ship_to").agg(
        F.sum("shipped_weight").alias("_w"), F.sum("shipped_volume").alias("_v")
    ).select("origin_zone", "ship_to", F.when(F.col("_v") != 0, F.col("_w") / F.col("_v")).alias("lane_density"))
    # loads without an origin zone match no lane; spread them instead of sending all to one task
    out = q.withColumn("_oz", spread_null_key(F.col("origin_zone"), F.col("load_id"))).join(
        lanes.withColumnRenamed("origin_zone", "_oz"), ["_oz", "ship_to"], "left").drop("_oz")
    cls = F.when(F.col("lane_density") < consts.density_threshold, F.lit("light")).when(
        F.col("lane_density") >= consts.density_threshold, F.lit("dense"))
    return out.select("load_id", "origin_zone", "ship_to", "load_density", "lane_density", cls.alias("lane_class"))


def line_shares(lines: DataFrame) -> DataFrame:
    """Each distinct line's share of its load's net weight and net volume.

    Totals span the distinct lines of every stage of the load; shares are
    rounded half up to eight places.
    """
    keys = ["shipment_id", "stage", "delivery_id", "item"]
    dl = lines.dropDuplicates(keys).select(*keys, "net_weight", "net_volume").withColumn("load_id", load_key("shipment_id"))
    totals = dl.groupBy("load_id").agg(F.sum("net_weight").alias("_tw"), F.sum("net_volume").alias("_tv"))
    out = dl.join(totals, "load_id")

    def share(v: str, t: str) -> Column:
        return F.round(F.when(F.col(t) != 0, F.col(v) / F.col(t)), 8).cast("decimal(30,8)")

    return out.select(*keys, "load_id", share("net_weight", "_tw").alias("weight_share"),
                      share("net_volume", "_tv").alias("volume_share"))


LINE_SHARES_SQL = """
WITH d AS (SELECT DISTINCT shipment_id, stage, delivery_id, item, net_weight, net_volume FROM delivery_lines),
k AS (SELECT *, regexp_replace(trim(shipment_id), '^0+', '') AS load_id FROM d),
t AS (SELECT load_id, sum(net_weight) AS tw, sum(net_volume) AS tv FROM k GROUP BY load_id)
SELECT shipment_id, stage, delivery_id, item, k.load_id,
       CAST(round(CASE WHEN tw <> 0 THEN net_weight / tw END, 8) AS DECIMAL(30,8)) AS weight_share,
       CAST(round(CASE WHEN tv <> 0 THEN net_volume / tv END, 8) AS DECIMAL(30,8)) AS volume_share
FROM k JOIN t ON k.load_id = t.load_id
"""


def fill_freight_class(ship_to: Column, freight_code: Column) -> Column:
    """Freight class of a delivery line: a ship-to of at most one character takes
    the declared code (C customer, I interplant); otherwise a ship-to starting
    with a digit is a customer; anything else is unknown (NULL)."""
    st = F.trim(ship_to)
    code = F.upper(F.trim(freight_code))
    return (
        F.when(F.coalesce(F.length(st), F.lit(0)) <= 1,
               F.when(code == "C", F.lit("customer")).when(code == "I", F.lit("interplant")))
        .when(st.rlike("^[0-9]"), F.lit("customer"))
    )


def current_order_links(order_links: DataFrame) -> DataFrame:
    """The newest link of each order to a load (ties: greatest load id);
    older versions may point the order at a different load."""
    links = order_links.select(F.trim("order_id").alias("order_id"), load_key("shipment_id").alias("link_load_id"), "loaded")
    return latest_per_key(links, ["order_id"], ["loaded"], ["link_load_id"]).drop("loaded")


def load_costs(tenders: DataFrame) -> DataFrame:
    """Accepted tender cost per load: the total of its accepted last tender rows."""
    return accepted_last_rows(distinct_tenders(tenders)).groupBy("load_id").agg(F.sum("total").alias("load_cost"))


# ---------------------------------------------------------------------------
# Line-level fill frame
# ---------------------------------------------------------------------------


def lane_density_by_load(lines: DataFrame, consts: FillConstants = DEFAULTS) -> DataFrame:
    """Per load: its lane's density and class, from one pass over the lines.

    Shipped quantities and the lane of each load come from a two-level
    aggregate (per delivery item, then per load); lane totals are aggregated
    per lane with partial combining, so a hot lane stays cheap, and joined back
    to the per-load rows, never to line rows.
    """
    per_item = lines.groupBy(
        load_key("shipment_id").alias("load_id"), F.trim("delivery_id").alias("d"), "item", F.trim("material").alias("m")
    ).agg(F.max("gross_weight").alias("w"), F.max("gross_volume").alias("v"),
          F.max(F.trim("origin_zone")).alias("oz"), F.max(F.trim("ship_to")).alias("st"))
    loads = per_item.groupBy("load_id").agg(
        F.sum("w").alias("w"), F.sum("v").alias("v"), F.max("oz").alias("oz"), F.max("st").alias("st"))
    lanes = loads.where(F.col("oz").isNotNull() & F.col("w").isNotNull() & F.col("v").isNotNull()).groupBy("oz", "st").agg(
        F.sum("w").alias("_w"), F.sum("v").alias("_v"))
    lanes = lanes.select("oz", "st", F.when(F.col("_v") != 0, F.col("_w") / F.col("_v")).alias("lane_density"))
    # loads without an origin zone match no lane; spread them instead of sending all to one task
    out = loads.withColumn("_oz", spread_null_key(F.col("oz"), F.col("load_id"))).join(
        lanes.withColumnRenamed("oz", "_oz"), ["_oz", "st"], "left")
    cls = F.when(F.col("lane_density") < consts.density_threshold, F.lit("light")).when(
        F.col("lane_density") >= consts.density_threshold, F.lit("dense"))
    return out.select("load_id", "lane_density", cls.alias("lane_class"))


def listed_zones(lines: DataFrame, listed_origins: DataFrame) -> DataFrame:
    """The origin zones of ``lines`` that are listed, as (origin_zone).

    ``listed_origins`` has (value, whole): a whole zone, or the start of one.
    Each zone is taken apart into all of its starts, so both kinds are found by
    one join on equality.
    """
    zones = lines.select(F.upper(F.trim("origin_zone")).alias("_zone"), F.trim("origin_zone").alias("origin_zone")).where("_zone <> ''").distinct()
    starts = zones.withColumn("_length", F.explode(F.sequence(F.lit(1), F.length("_zone")))).select(
        "origin_zone", F.left("_zone", F.col("_length")).alias("value"), (F.col("_length") == F.length("_zone")).alias("_all"))
    listed = listed_origins.select(F.upper(F.trim("value")).alias("value"), "whole").where("value <> ''").distinct()
    return starts.join(broadcast_if_small(listed), "value").where("_all OR NOT whole").select("origin_zone").distinct()


# Columns of a delivery line, and of its order's plan, that the quantities of its load are made from.
LOAD_COLUMNS = [
    "load_id", "stage", "shipment_id", "item", "_d", "_m", "_oid", "gross_weight", "gross_volume", "net_weight", "net_volume",
    "planned_gross_weight", "planned_gross_volume", "ship_condition", "max_weight", "origin_zone",
    "_tp_w", "_tp_v", "_tp_vmax", "_tp_spots",
]


def fill_lines(lines: DataFrame, plans: DataFrame, vehicles: DataFrame, tenders: DataFrame,
               listed_origins: DataFrame | None = None, consts: FillConstants = DEFAULTS,
               lowest_stage_only: bool = True, order_links: DataFrame | None = None) -> DataFrame:
    """Distinct delivery lines (of each load's lowest stage) with every per-load
    input of the fill model attached: plan quantities, capacity, density,
    shares, pallet spots and cost.

    Exact repeats are removed first with map-side combining; the distinct
    lines meet the truck plan by order, are then hash-partitioned by load once,
    and every per-load quantity is a window over that partitioning.  Only
    per-load frames (lane density, tender cost) are joined, on ``load_id``.
    With ``order_links``, ``order_link_current`` tells whether the newest link
    of the line's order points at this load; the links join on the same order
    key as the plan, so it adds no shuffle of the lines.  The values
    equal those of :func:`load_quantities`, :func:`vehicle_capacity`,
    :func:`lane_density` and :func:`line_shares`.
    """
    tp = truck_plan(plans, vehicles).select(
        F.col("order_id").alias("_o"), F.col("gross_weight").alias("_tp_w"), F.col("gross_volume").alias("_tp_v"),
        F.col("vehicle_max_weight").alias("_tp_vmax"), F.col("pallet_spots").alias("_tp_spots"),
    )
    distinct = lines.dropDuplicates().withColumn(
        "_oid", spread_null_key(F.trim("order_id"), F.col("shipment_id"), F.col("delivery_id"), F.col("item")))
    dl = distinct.join(tp, F.col("_oid") == tp["_o"], "left").drop("_o")
    if order_links is not None:
        # joined on the same order key as the plan, so the lines are not shuffled again
        links = current_order_links(order_links).withColumnRenamed("order_id", "_lo")
        dl = dl.join(links, F.col("_oid") == F.col("_lo"), "left").drop("_lo")
    dl = dl.withColumn("load_id", load_key("shipment_id")).repartition("load_id")
    if order_links is not None:
        dl = dl.withColumn("order_link_current", F.coalesce(F.col("link_load_id") == F.col("load_id"), F.lit(False))).drop(
            "link_load_id")
    dl = pack_columns(dl.withColumns({"_d": F.trim("delivery_id"), "_m": F.trim("material")}), LOAD_COLUMNS)
    load = Window.partitionBy("load_id")
    item = Window.partitionBy("load_id", "_d", "item", "_m")
    delivery = Window.partitionBy("load_id", "_d")
    order = Window.partitionBy("load_id", "_oid")

    # One sort serves the items and deliveries, as each window's order continues the one before; which row stands for its
    # group doesn't matter, as it only carries the group's value.
    dl = dl.withColumn("_dfirst", F.row_number().over(delivery.orderBy("item", "_m", "stage", "shipment_id", "_oid")) == 1)
    dl = dl.withColumn("_ifirst", F.row_number().over(item.orderBy("stage", "shipment_id", "_oid")) == 1)
    dl = dl.withColumns({"_iw": F.max("gross_weight").over(item), "_iv": F.max("gross_volume").over(item)})
    dl = dl.withColumns({
        "_dw": F.max(F.coalesce("_tp_w", "planned_gross_weight")).over(delivery),
        "_dv": F.max(F.coalesce("_tp_v", "planned_gross_volume")).over(delivery),
    })
    dl = dl.withColumn("_ofirst", F.row_number().over(order.orderBy("stage", "shipment_id", "item", "_m")) == 1)
    sc = F.trim("ship_condition")
    dl = dl.withColumns({
        "shipped_weight": F.sum(F.when(F.col("_ifirst"), F.col("_iw"))).over(load),
        "shipped_volume": F.sum(F.when(F.col("_ifirst"), F.col("_iv"))).over(load),
        "planned_weight": F.sum(F.when(F.col("_dfirst"), F.col("_dw"))).over(load),
        "planned_volume": F.sum(F.when(F.col("_dfirst"), F.col("_dv"))).over(load),
        "pallet_spots": F.sum(F.when(F.col("_ofirst"), F.col("_tp_spots"))).over(load),
        "_veh": F.max("_tp_vmax").over(load),
        "_c14": F.max(F.coalesce(sc == "14", F.lit(False))).over(load),
        "_c10": F.max(F.coalesce(sc == "10", F.lit(False))).over(load),
        "_line_max": F.max("max_weight").over(load),
        "origin_zone": F.max(F.trim("origin_zone")).over(load),
        "_tw": F.sum("net_weight").over(load),
        "_tv": F.sum("net_volume").over(load),
        "_low": F.min("stage").over(load),
    })
    weight = (
        F.when(F.col("_veh").isNotNull(), F.col("_veh"))
        .when(F.col("_c14"), F.lit(consts.heavy_condition_weight))
        .when(F.col("_c10"), F.lit(consts.standard_condition_weight))
        .otherwise(F.col("_line_max"))
    )

    def share(v: str, t: str) -> Column:
        return F.round(F.when(F.col(t) != 0, F.col(v) / F.col(t)), 8).cast("decimal(30,8)")

    dl = dl.withColumns({
        "status": F.when(F.col("planned_weight").isNull(), F.lit("Ordered")).otherwise(F.lit("Shipped")),
        "weight_capacity": weight.cast("double"),
        "volume_capacity": F.lit(consts.trailer_volume).cast("double"),
        "load_density": F.when(F.col("shipped_volume") != 0, F.col("shipped_weight") / F.col("shipped_volume")),
        "weight_share": share("net_weight", "_tw"),
        "volume_share": share("net_volume", "_tv"),
    })
    if lowest_stage_only:
        dl = dl.where(F.col("stage") == F.col("_low"))
    dl = dl.drop(*[c for c in dl.columns if c.startswith("_") and c != PACKED])
    out = unpack_columns(dl.join(lane_density_by_load(lines, consts), "load_id", "left").join(load_costs(tenders), "load_id", "left"))
    out = out.withColumn("fill_freight_class", fill_freight_class(F.col("ship_to"), F.col("freight_code")))
    if listed_origins is None:
        return out.withColumn("listed_origin", F.lit(False))
    return join_membership_flag(out, broadcast_if_small(listed_zones(lines, listed_origins)), "origin_zone", "listed_origin")


def fill_opportunity(frame: DataFrame, consts: FillConstants = DEFAULTS) -> DataFrame:
    """Six buckets that price unused truck capacity, and their total.

    The lane class picks the basis: dense lanes measure weight against the
    truck's weight capacity, light lanes volume against the trailer volume.
    Buckets are computed in order on unclamped values (later buckets subtract
    earlier ones), then each is clamped at 0 and added.  An unknown lane class
    gives 0 in every bucket; a NULL plan on a known class leaves the cut and
    segment buckets and the total NULL.
    """
    C = F.coalesce(F.col("load_cost").cast("double"), F.lit(0.0))
    W = F.col("weight_capacity")
    w_std = F.when(W.isNotNull(), W - consts.weight_margin).otherwise(F.lit(consts.default_standard_weight))
    slots = F.coalesce(F.col("max_pallets"), F.lit(consts.default_slots))
    dense = F.col("lane_class") == "dense"
    light = F.col("lane_class") == "light"
    known = F.col("lane_class").isNotNull()
    cap = F.when(dense, W).when(light, F.lit(consts.trailer_volume))
    limit = F.when(dense, w_std).when(light, F.lit(consts.trailer_volume))
    plan = F.when(dense, F.col("planned_weight")).when(light, F.col("planned_volume"))
    ship = F.when(dense, F.col("shipped_weight")).when(light, F.col("shipped_volume"))
    share = F.when(dense, F.col("weight_share").cast("double")).when(light, F.col("volume_share").cast("double"))
    listed = F.col("listed_origin")
    no_plan = (F.col("planned_weight") == 0) & (F.col("planned_volume") == 0)
    blocked = F.coalesce(no_plan & ~listed, F.lit(False))

    def gap(x: Column) -> Column:
        return (cap - x) / cap * C * share

    used = F.when(listed, ship).otherwise(plan)
    spots = F.coalesce(F.col("pallet_spots"), F.col("floor_positions"))
    b1 = F.when(known & ~blocked & F.coalesce((spots >= slots) & (plan < limit), F.lit(False)), gap(used)).otherwise(0.0)
    b2 = F.when(
        dense & F.coalesce(F.col("load_density") >= consts.density_threshold, F.lit(False)),
        F.when((w_std < plan) & (plan < W), gap(plan))
        .when((plan > 0) & (plan < w_std), F.lit(consts.weight_margin) / W * C * share)
        .otherwise(0.0),
    ).otherwise(0.0)
    frame = frame.withColumns({"_b1": b1, "_b2": b2})
    b3 = F.when(~known | blocked, F.lit(0.0)).otherwise(gap(used) - F.col("_b2") - F.col("_b1"))
    frame = frame.withColumn("_b3", b3)
    b4 = F.when(
        known & ~blocked & F.coalesce((F.col("floor_positions") < slots) & (plan < limit), F.lit(False)),
        gap(used) - F.col("_b2") - F.col("_b3"),
    ).otherwise(0.0)
    negative_plan = (F.col("planned_weight") < 0) | (F.col("planned_volume") < 0)
    b5 = F.when(~known, F.lit(0.0)).when(negative_plan | (ship >= plan + 1), F.lit(0.0)).otherwise(
        (plan - ship) / W * C * share
    )
    all_zero = (
        (F.col("planned_weight") == 0) & (F.col("planned_volume") == 0)
        & (F.col("shipped_weight") == 0) & (F.col("shipped_volume") == 0)
    )
    b6 = F.when(
        known & ~listed & F.coalesce((plan <= 0) & (F.col("net_volume") > 0) & (ship < cap) & ~all_zero, F.lit(False)),
        gap(ship),
    ).otherwise(0.0)
    frame = frame.withColumns({"_b4": b4, "_b5": b5, "_b6": b6})
    names = {
        "_b1": "floor_full_amt", "_b2": "increment_amt", "_b3": "segment_amt",
        "_b4": "last_truck_amt", "_b5": "cut_amt", "_b6": "unplanned_amt",
    }
    raw = {f"{v}_raw": F.col(k) for k, v in names.items()}
    clamped = {v: clamp_min(F.col(k), 0.0) for k, v in names.items()}
    frame = frame.withColumns({**raw, **clamped})
    total = None
    for v in names.values():
        total = F.col(v) if total is None else total + F.col(v)
    return frame.withColumn("fill_opportunity_amt", total).drop(*names.keys())


def space_loss(frame: DataFrame, consts: FillConstants = DEFAULTS) -> DataFrame:
    """Cost of truck space taken by pallets, operating clearance, cases and
    product density, per line.

    Pallets are estimated from the tare weight of each line; the pallet load is
    pallets per distinct line of the load.  Per-load sums and averages are
    windows over the load, so a frame already partitioned by load needs no
    further exchange.
    """
    C = F.coalesce(F.col("load_cost").cast("double"), F.lit(0.0))
    load = Window.partitionBy("load_id")
    pallets = F.round((F.col("gross_weight") - F.col("net_weight")) / consts.pallet_tare_weight)
    f = frame.withColumn("pallets_est", pallets)
    f = f.withColumns({
        "net_order_weight": F.col("planned_weight") - consts.pallet_volume_net * F.col("pallets_est"),
        "net_order_volume": F.col("planned_volume") - consts.pallet_volume_net * F.col("pallets_est"),
        "_net_ratio": F.when(F.col("planned_gross_weight") != 0,
                             consts.max_gross_for_net * F.col("planned_net_weight") / F.col("planned_gross_weight")),
    })
    f = f.withColumns({
        "load_pallets": F.sum("pallets_est").over(load),
        "line_count": F.count(F.lit(1)).over(load),
        "load_net_volume": F.sum("net_volume").over(load),
        "_aw": F.avg("net_order_weight").over(load),
        "_av": F.avg("net_order_volume").over(load),
        "_ar": F.avg("_net_ratio").over(load),
    })
    f = f.withColumns({
        "pallet_load": F.col("load_pallets") / F.col("line_count"),
        "net_density": F.when(F.col("_av") != 0, F.col("_aw") / F.col("_av")),
    }).withColumn(
        "max_net_volume",
        F.greatest(F.when(F.col("net_density") != 0, F.col("_ar") / F.col("net_density")), F.lit(consts.min_max_net_volume)),
    ).drop("_aw", "_av", "_ar", "_net_ratio")
    pallet_fraction = F.col("pallet_load") * consts.pallet_volume / consts.cube_for_fraction
    net_fill = F.col("load_net_volume") / consts.cube_for_fraction
    dense_load = F.coalesce(F.col("load_density") >= consts.density_threshold, F.lit(False))
    density_fraction = F.when(~dense_load, F.lit(0.0)).otherwise(
        1 - F.col("max_net_volume") / consts.cube_for_fraction - consts.operating_space - pallet_fraction
    )
    density_amount = F.when(~dense_load, F.lit(0.0)).otherwise(
        (1 - F.col("max_net_volume") / consts.cube_for_amount - consts.operating_space
         - F.col("pallet_load") * consts.pallet_volume / consts.cube_for_amount) * C
    )
    return f.withColumns({
        "pallet_impact_amt": F.col("pallet_load") * consts.pallet_volume / consts.cube_for_amount * C,
        "pallet_impact_pct": pallet_fraction,
        "operating_space_pct": F.lit(consts.operating_space),
        "operating_space_amt": consts.operating_space * C,
        "net_fill_rate": net_fill,
        "case_impact_amt": net_fill * C,
        "density_gap_pct": density_fraction,
        "density_gap_amt": density_amount,
    })


def allocate_by_share(frame: DataFrame) -> DataFrame:
    """Spread each load's planned and shipped quantities over its lines by share.

    Planned totals already carry truck-plan totals where present (see
    :func:`load_quantities`).  Weight follows the weight share, volume the
    volume share; factors are rounded to four places.
    """
    ws = F.col("weight_share").cast("double")
    vs = F.col("volume_share").cast("double")
    return frame.withColumns({
        "alloc_planned_weight": F.round(F.col("planned_weight") * ws, 4),
        "alloc_planned_volume": F.round(F.col("planned_volume") * vs, 4),
        "alloc_shipped_weight": F.round(F.col("shipped_weight") * ws, 4),
        "alloc_shipped_volume": F.round(F.col("shipped_volume") * vs, 4),
        "alloc_load_cost": F.round(F.coalesce(F.col("load_cost").cast("double"), F.lit(0.0)) * ws, 4),
    })


LOAD_QUANTITIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM delivery_lines),
l AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, * FROM d),
tp AS (""" + TRUCK_PLAN_SQL + """),
s AS (SELECT load_id, sum(w) AS shipped_weight, sum(v) AS shipped_volume FROM (
        SELECT load_id, max(gross_weight) AS w, max(gross_volume) AS v FROM l
        GROUP BY load_id, trim(delivery_id), item, trim(material)) GROUP BY load_id),
p AS (SELECT load_id, sum(w) AS planned_weight, sum(v) AS planned_volume FROM (
        SELECT load_id, max(coalesce(tp.gross_weight, l.planned_gross_weight)) AS w,
               max(coalesce(tp.gross_volume, l.planned_gross_volume)) AS v
        FROM l LEFT JOIN tp ON trim(l.order_id) = tp.order_id GROUP BY load_id, trim(delivery_id)) GROUP BY load_id)
SELECT coalesce(s.load_id, p.load_id) AS load_id, shipped_weight, shipped_volume, planned_weight, planned_volume,
       CASE WHEN planned_weight IS NULL THEN 'Ordered' ELSE 'Shipped' END AS status
FROM s FULL JOIN p ON s.load_id = p.load_id
"""

VEHICLE_CAPACITY_SQL = """
WITH l AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, trim(order_id) AS order_id,
                  trim(ship_condition) AS sc, max_weight FROM delivery_lines),
tp AS (""" + TRUCK_PLAN_SQL + """),
v AS (SELECT load_id, max(vehicle_max_weight) AS veh FROM (SELECT DISTINCT load_id, order_id FROM l) o
      JOIN tp ON o.order_id = tp.order_id GROUP BY load_id),
g AS (SELECT load_id, bool_or(coalesce(sc = '14', false)) AS c14, bool_or(coalesce(sc = '10', false)) AS c10,
             max(max_weight) AS line_max FROM l GROUP BY load_id)
SELECT g.load_id,
       CAST(CASE WHEN v.veh IS NOT NULL THEN v.veh WHEN c14 THEN 43500 WHEN c10 THEN 45500 ELSE line_max END AS DOUBLE)
         AS weight_capacity,
       3533.0::DOUBLE AS volume_capacity
FROM g LEFT JOIN v ON g.load_id = v.load_id
"""

LANE_DENSITY_SQL = """
WITH q AS (""" + LOAD_QUANTITIES_SQL + """),
ln AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, max(trim(origin_zone)) AS origin_zone,
              max(trim(ship_to)) AS ship_to FROM delivery_lines GROUP BY 1),
j AS (SELECT q.load_id, ln.origin_zone, ln.ship_to, q.shipped_weight, q.shipped_volume,
             CASE WHEN shipped_volume <> 0 THEN shipped_weight / shipped_volume END AS load_density
      FROM q LEFT JOIN ln ON q.load_id = ln.load_id),
lane AS (SELECT origin_zone, ship_to, CASE WHEN sum(shipped_volume) <> 0 THEN sum(shipped_weight) / sum(shipped_volume) END AS lane_density
         FROM j WHERE origin_zone IS NOT NULL AND shipped_weight IS NOT NULL AND shipped_volume IS NOT NULL GROUP BY ALL)
SELECT j.load_id, j.origin_zone, j.ship_to, j.load_density, lane.lane_density,
       CASE WHEN lane.lane_density < 13.1 THEN 'light' WHEN lane.lane_density >= 13.1 THEN 'dense' END AS lane_class
FROM j LEFT JOIN lane ON j.origin_zone = lane.origin_zone AND j.ship_to = lane.ship_to
"""
