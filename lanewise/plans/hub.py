"""The on-time hub and the customer and interplant on-time marts.

The hub puts every per-stage, per-order and per-load fact on each event row.
Shipment events are the largest table: the valid rows are de-duplicated
(with map-side combining) and hash-partitioned by the normalized load key, and
no later step moves them again; every fact
is then a window partitioned by ``load_id`` alone or by ``load_id`` plus a
stage, order or profile.  All of those accept the one load partitioning, so
they only add local sorts, in which the columns that no fact needs travel as
one.  Facts from other tables (tender costs and
hierarchy, sourcing flags, delivery-line totals) are reduced to one row per
load and joined on ``load_id`` only, which keeps the event side in place;
ship-to attributes come from the fixed-size location dimension by broadcast.

The definitions are the same as those of the single-purpose reports in
:mod:`lanewise.plans.ontime`, restricted to valid, distinct events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.dates import month_start
from lanewise.functions.numbers import bin_values
from lanewise.functions.text import canonical_name, is_missing, is_present_id, load_key, upper_trimmed
from lanewise.operators.joins import broadcast_if_small, first_hits
from lanewise.operators.windows import PACKED, pack_columns, unpack_columns
from lanewise.plans.events import arrival_verdict, freight_class
from lanewise.plans.ontime import PROFILE_DEADLINES, override_lookup, override_probes
from lanewise.plans.tenders import distinct_tenders
from lanewise.sources.tables import current_rows

TENDER_COSTS = ["total", "linehaul", "fuel", "accessorial", "auction_premium", "carrier_mix", "unsourced"]
BU_COLUMNS = [f"bu{i:02d}_units" for i in range(1, 14)]
# Reason bucket of a stage whose delay was not assigned to a cause (it loaded on time).
NOT_ASSIGNED = "Not Assigned"



def _by(*extra: str):
    """A window over one load, optionally narrowed by stage, order or profile."""
    return Window.partitionBy("load_id", *extra)


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("int")


def ship_to_attributes(locations: DataFrame) -> DataFrame:
    """One row per ship-to from the current location versions: name, state,
    channel and key-account flag (greatest value where two versions are current)."""
    cur = current_rows(locations)
    return cur.groupBy(F.trim("location_id").alias("ship_to")).agg(
        F.max(F.trim("name")).alias("ship_to_current_name"),
        F.max(F.trim("state")).alias("ship_to_state"),
        F.max(F.trim("channel_name")).alias("channel_name"),
        F.max(F.coalesce(upper_trimmed("key_account") == "Y", F.lit(False))).alias("key_account"),
    )


def tender_load_facts(tenders: DataFrame, charges: DataFrame) -> DataFrame:
    """Per load: greatest tender costs and business-unit counts, customer
    hierarchy, the primary-carrier flag of each (carrier, service) as a map, and
    whether any charge line says the load was bought at auction."""
    t = distinct_tenders(tenders)
    per_pair = t.groupBy("load_id", F.trim("carrier_id").alias("c"), F.trim("service").alias("s")).agg(
        F.coalesce(F.max("weekly_award") > 0.01, F.lit(False)).alias("p"))
    flags = per_pair.groupBy("load_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "c", "s"), F.col("p")))).alias("primary_by_carrier"))
    facts = t.groupBy("load_id").agg(
        F.min(F.struct(F.col("event_at"), F.trim("origin_zone").alias("z"))).getField("z").alias("first_tender_zone"),
        *[F.max(c).alias(f"tender_{c}") for c in TENDER_COSTS],
        *[F.max(c).alias(c) for c in BU_COLUMNS],
        F.max(F.trim("customer")).alias("customer"),
        F.max(F.trim("level3_name")).alias("level3_name"),
        F.max(F.trim("level5_name")).alias("level5_name"),
        F.max(F.trim("level12_name")).alias("level12_name"),
    )
    auctions = charges.groupBy(load_key("shipment_id").alias("load_id")).agg(
        F.bool_or(F.coalesce(upper_trimmed("auction") == "YES", F.lit(False))).alias("true_auction"))
    return facts.join(flags, "load_id", "full").join(auctions, "load_id", "full")


def line_load_facts(lines: DataFrame) -> DataFrame:
    """Per load: gross weight and volume of its distinct delivery lines and the
    number of distinct deliveries."""
    return lines.distinct().groupBy(load_key("shipment_id").alias("load_id")).agg(
        F.sum("gross_weight").alias("line_gross_weight"), F.sum("gross_volume").alias("line_gross_volume"),
        F.count_distinct(F.trim("delivery_id")).alias("deliveries"),
    )


def events_by_load(events: DataFrame) -> DataFrame:
    """Valid, distinct events keyed and hash-partitioned by ``load_id``.

    Repeats are removed first, with map-side combining, so however many
    copies of one row arrive, each map task sends it once; the distinct rows
    are then hash-partitioned by load, and every later window reuses that
    partitioning.
    """
    distinct = events.where(is_present_id("shipment_id")).dropDuplicates()
    return distinct.withColumn("load_id", load_key("shipment_id")).repartition("load_id")


# Columns of an event that its stage, order and load facts are made from.
FACT_COLUMNS = [
    "load_id", "stage", "event_at", "first_appt", "requested_to", "arrived_at", "order_id", "reason_bucket", "ship_to",
    "ship_condition", "on_time", "status", "late", "freight_code", "service", "planned_end", "auction", "ready_at",
    "load_end_at", "scheduled_at", "tendered_at",
]


def _greatest_at_last(value: Column, window: WindowSpec, among: str = "true") -> Column:
    """The greatest ``value`` of a window's newest rows.

    Time and value are compared together, so one pass over the rows finds
    both; a window for the time and one for the value would copy them twice.
    """
    timed = F.expr(among) & F.col("event_at").isNotNull()
    return F.max(F.when(timed, F.struct("event_at", value.alias("v")))).over(window)["v"]


def _greatest_at_first(value: Column, window: WindowSpec) -> Column:
    """The greatest ``value`` of a window's oldest rows."""
    age = F.expr("TIMESTAMP_NTZ '2000-01-01' - event_at")  # greatest for the oldest row
    return F.max(F.when(age.isNotNull(), F.struct(age.alias("age"), value.alias("v")))).over(window)["v"]


def _least_at_first(value: Column, window: WindowSpec) -> Column:
    """The least ``value`` of a window's oldest rows; NULL only if none of them has one."""
    entry = F.struct("event_at", value.isNull().alias("missing"), value.alias("v"))
    return F.min(F.when(F.col("event_at").isNotNull(), entry)).over(window)["v"]


def _with_stage_facts(ev: DataFrame) -> DataFrame:
    ev = ev.withColumns({
        "_s_appt": _least_at_first(F.col("first_appt"), _by("stage")),
        "_s_req": F.max("requested_to").over(_by("stage")),
        "_s_arr": F.max("arrived_at").over(_by("stage")),
        "_s_first_arr": _greatest_at_first(F.col("arrived_at"), _by("stage")),
        "_s_first_appt_max": _greatest_at_first(F.col("first_appt"), _by("stage")),
    })
    deadline = F.coalesce(F.col("_s_appt"), F.col("_s_req"))
    return ev.withColumns({
        "arrival_deadline": deadline,
        "arrival_verdict": arrival_verdict(F.col("_s_arr"), deadline),
        "stage_delivery_flag": F.coalesce((F.col("_s_first_arr") <= F.col("_s_first_appt_max")).cast("int"), F.lit(0)),
    })


def load_overrides(events: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per load, the manual bucket and reason of each of its orders that has one, as a map.

    The lookup meets the distinct pairs of order and load only, never whole events.
    """
    pairs = events.where(is_present_id("shipment_id")).select(F.trim("order_id").alias("order_id"), load_key("shipment_id").alias("load_id")).distinct()
    hits = first_hits(pairs, ["order_id", "load_id"], override_lookup(overrides), "match_key", override_probes(), ["bucket", "reason"])
    entry = F.struct(F.coalesce("order_id", F.lit("")), F.struct("bucket", "reason"))
    return hits.groupBy("load_id").agg(F.map_from_entries(F.collect_list(entry)).alias("_overrides"))


def _with_order_facts(ev: DataFrame, by_load: DataFrame) -> DataFrame:
    ev = ev.withColumn("original_bucket", _greatest_at_last(F.trim("reason_bucket"), _by("order_id")))
    override = F.try_element_at("_overrides", F.coalesce("order_id", F.lit("")))
    return ev.join(by_load, "load_id", "left").withColumns({
        "override_bucket": override["bucket"],
        "override_reason": override["reason"],
        "final_bucket": F.coalesce(override["bucket"], "original_bucket"),
    })


def _with_load_facts(ev: DataFrame) -> DataFrame:
    ship_to = F.trim("ship_to")
    a = F.when(is_missing("ship_condition"), F.lit(0)).otherwise(F.col("on_time"))
    b = F.when(is_missing("status"), F.lit(0)).otherwise(F.col("late"))
    interplant_row = (~F.coalesce(ship_to.rlike("^[0-9]"), F.lit(False))) | F.coalesce(upper_trimmed("freight_code") == "E", F.lit(False))
    measurable_row = F.col("arrived_at").isNotNull() & (F.col("first_appt").isNotNull() | F.col("requested_to").isNotNull())
    ev = ev.withColumn("_i_row", interplant_row & measurable_row)
    auction = F.max(upper_trimmed("auction")).over(_by())
    top = F.max(F.struct(F.col("stage"), F.col("event_at"), ship_to.alias("s"))).over(_by())
    ev = ev.withColumns({
        "load_service": _greatest_at_last(F.trim("service"), _by()),
        "stop_count": (F.size(F.collect_set(ship_to).over(_by())) + F.max(ship_to.isNull().cast("int")).over(_by())).cast("int"),
        "latest_planned_end": F.max("planned_end").over(_by()),
        "auction_flag": F.when(auction.isin("YES", "NO"), auction),
        "_lv_num": F.max("on_time").over(_by()),
        "_lv_den": F.max(a + b).over(_by()),
        "_lv_meas": F.max(_flag(F.col("ready_at").isNotNull() | F.col("load_end_at").isNotNull())).over(_by()),
        "_i_on": _greatest_at_last(_flag(F.upper(F.trim("reason_bucket")) == "ON TIME"), _by(), "_i_row"),
        "_i_known": _greatest_at_last(_flag(~is_missing("reason_bucket")), _by(), "_i_row"),
        "_i_any": F.max(_flag(F.col("_i_row"))).over(_by()),
        "_top": top,
        "_max_stage": F.max("stage").over(_by()),
        "_max_flag": F.max("stage_delivery_flag").over(_by()),
        "_svc_meas": F.max(_flag(
            (F.trim("status") == "7") & F.col("scheduled_at").isNotNull() & F.col("tendered_at").isNotNull()
            & F.col("first_appt").isNotNull())).over(_by()),
    })
    pct = F.when(F.col("_lv_den") != 0, F.lit(100.0) * F.col("_lv_num") / F.col("_lv_den"))
    meas = F.col("_lv_meas") == 1
    return ev.withColumns({
        "loading_pct": pct,
        "loading_verdict": F.when(meas & (pct == 100), F.lit("on_time")).when(meas & (pct < 100), F.lit("late")),
        "interplant_verdict": F.when(F.col("_i_any") == 1, F.when(F.col("_i_on") == 1, F.lit("on_time")).when(
            F.col("_i_known") == 1, F.lit("late"))),
        "final_stage": F.col("_top.stage"),
        "final_ship_to": F.col("_top.s"),
        "delivery_score": F.try_divide(F.col("_max_flag").cast("double"), F.col("_max_stage")),
        "service_measurable": F.col("_svc_meas") == 1,
    })


# Zone codes that start with this prefix are named after their site.
SITE_ZONE_PREFIX = "SZ"
ON_TIME = "On Time"


def lane_endpoints(df: DataFrame, site_zone_prefix: str = SITE_ZONE_PREFIX) -> DataFrame:
    """Lane origin and destination labels of hub rows.

    The origin zone falls back to the zone of the load's earliest tender; the
    origin label is the zone name when the zone is a site zone, else the
    shipping site.  The destination is the ship-to for customer loads and the
    ship-to name for interplant loads.
    """
    zone = F.coalesce(F.when(~is_missing("origin_zone"), F.trim("origin_zone")), F.col("first_tender_zone"))
    return df.withColumn("lane_origin_zone", zone).withColumns({
        "lane_origin": F.when(zone.startswith(site_zone_prefix), F.trim("origin_zone_name")).otherwise(F.col("ship_point")),
        "lane_destination": F.when(F.col("freight_class") == "customer", F.col("ship_to")).otherwise(F.trim("ship_to_name")),
    })


def reporting_channel(df: DataFrame, domestic_country: str = "US") -> DataFrame:
    """Reporting channel: interplant loads form their own group, customer loads
    outside the domestic country are export, the rest take the ship-to's
    channel, and customers without one fall into a catch-all group."""
    return df.withColumn(
        "reporting_channel",
        F.when(F.col("freight_class") == "interplant", F.lit("Interplant"))
        .when(F.coalesce(upper_trimmed("dest_country") != domestic_country, F.lit(False)), F.lit("Export"))
        .otherwise(F.coalesce(F.col("channel_name"), F.lit("Other Customers"))),
    )


def apply_exemptions(df: DataFrame, exemptions: DataFrame) -> DataFrame:
    """Final bucket 'On Time' for exempt ship-tos.

    ``exemptions`` has (ship_to, carrier_id); a row without a carrier exempts
    the ship-to whatever the carrier.  They are reduced to one row per ship-to,
    so one join decides both kinds and keeps the number of rows.
    """
    carrier = F.nullif(F.trim("carrier_id"), F.lit(""))
    per_ship_to = exemptions.groupBy(F.trim("ship_to").alias("_ship_to")).agg(
        F.bool_or(carrier.isNull()).alias("_any"), F.collect_set(carrier).alias("_carriers"))
    out = df.join(broadcast_if_small(per_ship_to), F.trim("ship_to") == F.col("_ship_to"), "left")
    exempt = F.col("_any") | F.array_contains("_carriers", F.trim("carrier_id"))
    return out.withColumn("final_bucket", F.when(exempt, F.lit(ON_TIME)).otherwise(F.col("final_bucket"))).drop(
        "_ship_to", "_any", "_carriers")


def counting_units(df: DataFrame, load_unit_customers: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Customer on-time counting unit of each measurable row: the load for the
    listed customers, else the purchase order; emitted as measurable, on-time
    or late unit so that reports can count them distinctly.  The final bucket
    alone decides between on time and late."""
    unit = F.when(F.col("customer").isin(list(load_unit_customers)), F.col("load_id")).otherwise(F.trim("purchase_order"))
    measurable = F.coalesce(upper_trimmed("measurable") == "Y", F.lit(False))
    on_time = F.coalesce(F.upper(F.col("final_bucket")) == ON_TIME.upper(), F.lit(False))
    return df.withColumns({
        "measurable_unit": F.when(measurable, unit),
        "on_time_unit": F.when(measurable & on_time, unit),
        "late_unit": F.when(measurable & ~on_time, unit),
    })


def on_time_hub(events: DataFrame, overrides: DataFrame, locations: DataFrame, tenders: DataFrame,
                lines: DataFrame, charges: DataFrame, exemptions: DataFrame | None = None,
                load_unit_customers: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct shipment event with a valid id, enriched with its stage
    arrival verdict, final reason bucket (with optional exemptions), load
    profile, loading and interplant verdicts, final stop, delivery score,
    sourcing flags, tender costs and hierarchy, ship-to attributes, lane
    endpoints, reporting channel, counting units and per-load delivery-line
    totals."""
    ev = events_by_load(events).withColumns({
        "order_id": F.trim("order_id"), "carrier_id": F.trim("carrier_id"), "service": F.trim("service"),
    })
    ev = pack_columns(ev, FACT_COLUMNS)
    ev = _with_stage_facts(ev)
    ev = _with_order_facts(ev, load_overrides(events, overrides))
    ev = _with_load_facts(ev)
    ev = ev.drop(*[c for c in ev.columns if c.startswith("_") and c != PACKED])
    ev = ev.join(tender_load_facts(tenders, charges), "load_id", "left").join(line_load_facts(lines), "load_id", "left")
    ev = unpack_columns(ev).withColumns({
        "ship_to": F.trim("ship_to"), "ship_point": F.trim("ship_point"), "event_type": upper_trimmed("event_type"),
        "sold_to_canonical": canonical_name("sold_to_name"), "carrier_name_canonical": canonical_name("carrier_name"),
        "child_load_id": F.when(F.trim("child_shipment_id") != "", load_key("child_shipment_id")),
        "freight_class": freight_class(F.col("ship_to")),
        "distance_band": bin_values("distance"),
        "ship_month": month_start("event_at"),
    })
    hub = ev.join(broadcast_if_small(ship_to_attributes(locations)), "ship_to", "left")
    primary = F.coalesce(F.element_at(F.col("primary_by_carrier"), F.concat_ws("|", "carrier_id", "service")), F.lit(False))
    hub = hub.withColumns({
        "primary_carrier": primary,
        "true_auction": F.coalesce("true_auction", F.lit(False)),
        "key_account": F.coalesce("key_account", F.lit(False)),
        "parent_carrier_name": F.when(primary, F.trim("carrier_name")),
    }).drop("primary_by_carrier")
    if exemptions is not None:
        hub = apply_exemptions(hub, exemptions)
    return counting_units(reporting_channel(lane_endpoints(hub)), load_unit_customers)


# ---------------------------------------------------------------------------
# Customer and interplant on-time marts
# ---------------------------------------------------------------------------

MART_KEYS = [
    "load_id", "order_id", "purchase_order", "ship_to", "carrier_id", "ship_point",
    "channel_name", "delay_bucket", "profile", "delay_code",
]


def _profile_deadline(deadlines: dict[str, str]) -> Column:
    expr = None
    for prof, col in deadlines.items():
        expr = F.when(F.col("profile") == prof, F.col(col)) if expr is None else expr.when(F.col("profile") == prof, F.col(col))
    return expr


def customer_on_time_mart(hub: DataFrame) -> DataFrame:
    """Hub rows with a known origin zone, collapsed to ten keys.

    Adds the customer-service rate of the load (share of its orders whose final
    bucket is On Time, when measurable) and the verdict of the row's delivery
    profile; the delay bucket defaults to 'Not Assigned' (loaded on time) and
    the cause to the delay category.  Lane label, reporting channel and the
    counting units come from the hub.  Both per-load facts are windows over the
    hub's load partitioning, and the collapse groups by keys that include the
    load, so the mart adds no shuffle of event rows.
    """
    w_prof = _by("profile")
    rows = hub.withColumns({
        "purchase_order": F.trim("purchase_order"),
        "profile": F.when(~is_missing("profile"), upper_trimmed("profile")),
        "delay_code": F.trim("delay_code"),
    })
    dl = _profile_deadline(PROFILE_DEADLINES)
    arr, ddl = F.max("arrived_at").over(w_prof), F.max(dl).over(w_prof)
    on_order = F.when(F.upper("final_bucket") == "ON TIME", F.col("order_id"))
    orders = F.size(F.collect_set("order_id").over(_by()))
    on_orders = F.size(F.collect_set(on_order).over(_by()))
    rows = rows.withColumns({
        "profile_verdict": F.when(F.col("profile").isNull(), F.lit(None)).when(arr <= ddl, F.lit(1)).when(arr > ddl, F.lit(0)),
        "service_rate": F.when(F.col("service_measurable"), F.lit(100.0) * on_orders / orders),
    })
    rows = rows.where(~is_missing("origin_zone")).withColumns({
        "delay_bucket": F.when(is_missing("final_bucket"), F.lit(NOT_ASSIGNED)).otherwise(F.trim("final_bucket")),
        "cause": F.when(is_missing("delay_category"), F.lit("Unassigned")).otherwise(F.trim("delay_category")),
        "loading_rate": F.when(is_missing("final_bucket"), F.lit(1.0)).otherwise(F.lit(0.0)),
    })
    return rows.groupBy(*MART_KEYS).agg(
        F.max("freight_class").alias("freight_class"),
        F.max("ship_month").alias("ship_month"),
        F.max("cause").alias("cause"),
        F.max("arrival_verdict").alias("arrival_verdict"),
        F.max("interplant_verdict").alias("interplant_verdict"),
        F.max("service_measurable").alias("service_measurable"),
        F.max("distance").alias("distance"),
        F.max("distance_band").alias("distance_band"),
        F.max("parent_carrier_name").alias("parent_carrier_name"),
        F.max("business_unit").alias("business_unit"),
        F.max("customer").alias("customer"),
        F.max(F.concat("lane_origin", F.lit(" - "), "lane_destination")).alias("lane_label"),
        F.max("reporting_channel").alias("reporting_channel"),
        F.max("measurable_unit").alias("measurable_unit"),
        F.max("on_time_unit").alias("on_time_unit"),
        F.max("late_unit").alias("late_unit"),
        F.avg("service_rate").alias("service_rate"),
        F.avg("delivery_score").alias("delivery_score"),
        F.avg("profile_verdict").alias("profile_rate"),
        F.max("loading_rate").alias("loading_rate"),
    )


def interplant_on_time_mart(mart: DataFrame) -> DataFrame:
    """Rows of the customer on-time mart for loads shipped from one site to another."""
    return mart.where(F.col("freight_class") == "interplant")
