"""On-time performance metrics from shipment events.

Arrival, loading, interplant and customer-service on-time measures, appointment
history, load profiles and lane-level summaries.  Per-load work is built on
:mod:`lanewise.plans.events`, which co-locates each load's events once; the
reports then reduce per load before any grouping by carrier, lane or week, so
those groupings shuffle only small, partially aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.dates import month_start, week_start
from lanewise.functions.text import is_missing, load_key, upper_trimmed
from lanewise.operators.joins import join_cascade
from lanewise.operators.relational import date_spine, distinct_rows, row_print
from lanewise.plans.events import freight_class, stage_verdicts, with_load_key

# ---------------------------------------------------------------------------
# Arrival on time
# ---------------------------------------------------------------------------


def arrival_verdicts(events: DataFrame) -> DataFrame:
    """Arrival verdict per load and stage against the first appointment, else the
    requested delivery time."""
    return stage_verdicts(events).select(
        "load_id", "stage", "deadline", "arrived_at", "verdict"
    )


def carrier_on_time_by_month(events: DataFrame) -> DataFrame:
    """Distinct loads measurable, on time and late on arrival per carrier and month.

    A stage's carrier is its greatest trimmed carrier id; the month is that of
    the load's earliest event.  A load with one on-time and one late stage
    counts in both columns.  Loads are first reduced to one row per
    (carrier, month, load) with flags, so the final grouping by carrier only
    shuffles partial sums, however large one carrier's share is.
    """
    st = stage_verdicts(events)
    per_load = st.groupBy("carrier_id", month_start("load_first_event_at").alias("month"), "load_id").agg(
        F.max(F.col("verdict").isNotNull().cast("int")).alias("m"),
        F.max((F.col("verdict") == "on_time").cast("int")).alias("o"),
        F.max((F.col("verdict") == "late").cast("int")).alias("l"),
    )
    out = per_load.groupBy("carrier_id", "month").agg(
        F.sum("m").cast("bigint").alias("measurable_loads"),
        F.sum(F.coalesce(F.col("o"), F.lit(0))).cast("bigint").alias("on_time_loads"),
        F.sum(F.coalesce(F.col("l"), F.lit(0))).cast("bigint").alias("late_loads"),
    )
    return out.withColumn(
        "on_time_pct",
        F.when(F.col("measurable_loads") > 0, F.lit(100.0) * F.col("on_time_loads") / F.col("measurable_loads")),
    )


CARRIER_ON_TIME_BY_MONTH_SQL = """
WITH ev AS (
  SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, stage, event_at,
         first_appt, requested_to, arrived_at, trim(carrier_id) AS carrier_id
  FROM shipment_events),
firsts AS (SELECT load_id, stage, min(event_at) AS t0 FROM ev GROUP BY load_id, stage),
st AS (
  SELECT e.load_id, e.stage,
         min(CASE WHEN e.event_at = f.t0 THEN e.first_appt END) AS fa,
         max(e.requested_to) AS rq, max(e.arrived_at) AS arr, max(e.carrier_id) AS carrier_id
  FROM ev e JOIN firsts f ON e.load_id = f.load_id AND e.stage = f.stage
  GROUP BY e.load_id, e.stage),
lm AS (SELECT load_id, CAST(date_trunc('month', min(event_at)) AS DATE) AS month FROM ev GROUP BY load_id),
v AS (SELECT st.carrier_id, lm.month, st.load_id, st.arr, coalesce(st.fa, st.rq) AS deadline
      FROM st JOIN lm ON st.load_id = lm.load_id),
agg AS (
  SELECT carrier_id, month,
         count(DISTINCT CASE WHEN arr IS NOT NULL AND deadline IS NOT NULL THEN load_id END) AS measurable_loads,
         count(DISTINCT CASE WHEN arr <= deadline THEN load_id END) AS on_time_loads,
         count(DISTINCT CASE WHEN arr > deadline THEN load_id END) AS late_loads
  FROM v GROUP BY carrier_id, month)
SELECT carrier_id, month, measurable_loads, on_time_loads, late_loads,
       CASE WHEN measurable_loads > 0 THEN 100.0 * on_time_loads / measurable_loads END::DOUBLE AS on_time_pct
FROM agg
"""

ARRIVAL_VERDICTS_SQL = """
WITH ev AS (
  SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, stage, event_at,
         first_appt, requested_to, arrived_at FROM shipment_events),
firsts AS (SELECT load_id, stage, min(event_at) AS t0 FROM ev GROUP BY load_id, stage),
st AS (
  SELECT e.load_id, e.stage,
         coalesce(min(CASE WHEN e.event_at = f.t0 THEN e.first_appt END), max(e.requested_to)) AS deadline,
         max(e.arrived_at) AS arrived_at
  FROM ev e JOIN firsts f ON e.load_id = f.load_id AND e.stage = f.stage
  GROUP BY e.load_id, e.stage)
SELECT load_id, stage, deadline, arrived_at,
       CASE WHEN arrived_at <= deadline THEN 'on_time' WHEN arrived_at > deadline THEN 'late' END AS verdict
FROM st
"""


def lane_on_time_by_week(events: DataFrame) -> DataFrame:
    """Stage arrival verdict counts per origin, ship-to and week of the stage's
    earliest event."""
    st = stage_verdicts(events)
    v = F.col("verdict")
    out = st.groupBy("ship_point", "ship_to", week_start("first_event_at").alias("week")).agg(
        F.count(F.lit(1)).alias("stages"),
        F.count(F.when(v == "on_time", 1)).alias("on_time_stages"),
        F.count(F.when(v == "late", 1)).alias("late_stages"),
        F.count(F.when(v.isNull(), 1)).alias("unknown_stages"),
    )
    known = F.col("on_time_stages") + F.col("late_stages")
    return out.withColumn("on_time_pct", F.when(known > 0, F.lit(100.0) * F.col("on_time_stages") / known))


LANE_ON_TIME_BY_WEEK_SQL = """
WITH ev AS (
  SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, stage, event_at,
         first_appt, requested_to, arrived_at, trim(ship_point) AS ship_point, trim(ship_to) AS ship_to
  FROM shipment_events),
firsts AS (SELECT load_id, stage, min(event_at) AS t0 FROM ev GROUP BY load_id, stage),
st AS (
  SELECT e.load_id, e.stage, min(e.event_at) AS t0,
         coalesce(min(CASE WHEN e.event_at = f.t0 THEN e.first_appt END), max(e.requested_to)) AS deadline,
         max(e.arrived_at) AS arr, max(e.ship_point) AS ship_point, max(e.ship_to) AS ship_to
  FROM ev e JOIN firsts f ON e.load_id = f.load_id AND e.stage = f.stage
  GROUP BY e.load_id, e.stage),
agg AS (
  SELECT ship_point, ship_to, CAST(date_trunc('week', t0) AS DATE) AS week, count(*) AS stages,
         count(CASE WHEN arr <= deadline THEN 1 END) AS on_time_stages,
         count(CASE WHEN arr > deadline THEN 1 END) AS late_stages,
         count(CASE WHEN arr IS NULL OR deadline IS NULL THEN 1 END) AS unknown_stages
  FROM st GROUP BY ALL)
SELECT *, CASE WHEN on_time_stages + late_stages > 0
               THEN 100.0 * on_time_stages / (on_time_stages + late_stages) END::DOUBLE AS on_time_pct
FROM agg
"""


def late_cause_breakdown(events: DataFrame) -> DataFrame:
    """Late stages per carrier and original reason bucket, with each cause's share.

    The cause is the trimmed bucket on the stage's latest event ('Unknown' when
    blank or missing).  Shares are computed against the carrier total with a
    small aggregate-and-join instead of a window over the hot carrier.
    """
    late = stage_verdicts(events).where(F.col("verdict") == "late").withColumn(
        "cause", F.coalesce(F.col("last_bucket"), F.lit("Unknown"))
    )
    by_cause = late.groupBy("carrier_id", "cause").agg(
        F.count(F.lit(1)).alias("late_stages"), F.count_distinct("load_id").alias("late_loads")
    )
    totals = by_cause.groupBy("carrier_id").agg(F.sum("late_stages").alias("_carrier_late"))
    return by_cause.join(totals, "carrier_id").select(
        "carrier_id", "cause", "late_stages", "late_loads",
        (F.lit(100.0) * F.col("late_stages") / F.col("_carrier_late")).alias("share_pct"),
    )


def interplant_arrival_verdicts(events: DataFrame) -> DataFrame:
    """Verdict of interplant and export loads from the original reason bucket of
    the load's last measurable interplant or export event."""
    ev = with_load_key(events)
    interplant = ~F.coalesce(F.trim("ship_to").rlike("^[0-9]"), F.lit(False))
    export = F.coalesce(upper_trimmed("freight_code") == "E", F.lit(False))
    measurable = F.col("arrived_at").isNotNull() & (F.col("first_appt").isNotNull() | F.col("requested_to").isNotNull())
    at_time = ev.where((interplant | export) & measurable).groupBy("load_id", "event_at").agg(
        F.bool_or(F.coalesce(F.upper(F.trim("reason_bucket")) == "ON TIME", F.lit(False))).alias("on"),
        F.bool_or(~is_missing("reason_bucket")).alias("known"),
    )
    last = at_time.groupBy("load_id").agg(F.max_by(F.struct("on", "known"), "event_at").alias("_l"))
    return last.select(
        "load_id", F.when(F.col("_l.on"), F.lit("on_time")).when(F.col("_l.known"), F.lit("late")).alias("verdict")
    )


# ---------------------------------------------------------------------------
# Appointments and load profile
# ---------------------------------------------------------------------------


def stage_appointments(events: DataFrame) -> DataFrame:
    """Appointment and planned end on a stage's first event, planned end on its last."""
    st = stage_verdicts(events)
    a, b = F.col("last_planned_end"), F.col("first_planned_end")
    return st.select(
        "load_id", "stage", "first_appt", "first_planned_end", "last_planned_end",
        F.when(a.isNotNull() & b.isNotNull(), a != b).alias("rescheduled"),
    )


def load_profile(events: DataFrame) -> DataFrame:
    """Per load: service on the last event, stop count, latest planned end, auction
    flag and the number of distinct event rows.

    Exact repeats are removed first, by fingerprint and with map-side combining,
    so copies of one row never gather in one task and only the columns needed
    move; one grouping by load then computes the rest.
    The service is the greatest non-NULL value at the latest event time (a
    ``max`` over an (event time, service) pair, where NULL sorts lowest).
    """
    ev = distinct_rows(events, load_id=load_key("shipment_id"), event_at="event_at", service="service", ship_to="ship_to",
                       planned_end="planned_end", auction="auction")
    ship_to = F.trim("ship_to")
    out = ev.groupBy("load_id").agg(
        F.max(F.struct(F.col("event_at"), F.trim("service").alias("s"))).alias("_svc"),
        (F.count_distinct(ship_to) + F.max(ship_to.isNull().cast("int"))).cast("int").alias("stop_count"),
        F.max("planned_end").alias("latest_planned_end"),
        F.max(upper_trimmed("auction")).alias("_auction"),
        F.count(F.lit(1)).alias("event_rows"),
    )
    return out.select(
        "load_id", F.col("_svc.s").alias("service"), "stop_count", "latest_planned_end",
        F.when(F.col("_auction").isin("YES", "NO"), F.col("_auction")).alias("auction"), "event_rows",
    )


def final_stop(events: DataFrame) -> DataFrame:
    """Ship-to of each load's final stop: highest stage, then latest event, then
    greatest trimmed ship-to."""
    ev = with_load_key(events)
    top = F.max(F.struct(F.col("stage"), F.col("event_at"), F.trim("ship_to").alias("ship_to")))
    out = ev.groupBy("load_id").agg(top.alias("_t"))
    return out.select(
        "load_id",
        F.col("_t.stage").alias("final_stage"),
        F.col("_t.ship_to").alias("final_ship_to"),
        freight_class(F.col("_t.ship_to")).alias("freight_class"),
    )


# ---------------------------------------------------------------------------
# Loading on time
# ---------------------------------------------------------------------------


def loading_verdicts(events: DataFrame) -> DataFrame:
    """Loading percent = 100 × max(on-time) / max(on-time + late) per load, where
    on-time counts 0 without a ship condition and late counts 0 without a status,
    and the verdict for measurable loads (ready or load-end time present)."""
    ev = with_load_key(events)
    a = F.when(is_missing("ship_condition"), F.lit(0)).otherwise(F.col("on_time"))
    b = F.when(is_missing("status"), F.lit(0)).otherwise(F.col("late"))
    agg = ev.groupBy("load_id").agg(
        F.max("on_time").alias("_num"),
        F.max(a + b).alias("_den"),
        F.bool_or(F.col("ready_at").isNotNull() | F.col("load_end_at").isNotNull()).alias("_measurable"),
    )
    pct = F.when(F.col("_den") != 0, F.lit(100.0) * F.col("_num") / F.col("_den"))
    agg = agg.withColumn("loading_pct", pct)
    verdict = (
        F.when(F.col("_measurable") & (F.col("loading_pct") == 100), F.lit("on_time"))
        .when(F.col("_measurable") & (F.col("loading_pct") < 100), F.lit("late"))
    )
    return agg.select("load_id", "loading_pct", verdict.alias("verdict"))


def loading_on_time_mart(events: DataFrame, with_lane: bool = False) -> DataFrame:
    """Latest stage-one pickup check-in and check-out per load with loading on-time
    and late counters; consolidated child loads are excluded.

    ``with_lane`` adds the lane of the kept rows (greatest trimmed origin zone,
    shipping point, ship-to and service) for weekly roll-ups.
    """
    ev = with_load_key(events)
    etype = upper_trimmed("event_type")
    kept = ev.where(
        (F.col("stage") == 1) & etype.isin("PICKCI", "PICKCO")
        & F.col("event_at").isNotNull() & F.col("ready_at").isNotNull() & F.col("load_end_at").isNotNull()
        & ~is_missing("delay_reason")
    ).withColumn("event_type", etype)
    children = ev.where(F.col("child_shipment_id").isNotNull()).select(
        load_key("child_shipment_id").alias("load_id")
    ).distinct()
    kept = kept.join(children, "load_id", "left_anti")
    on = (F.length(F.trim("ship_condition")) >= 2) & (F.col("on_time") > 0)
    late = (F.col("late") > 0) & ~is_missing("loading_status")
    lane = ["origin_zone", "ship_point", "ship_to", "service"] if with_lane else []
    at_time = kept.groupBy("load_id", "event_type", "event_at").agg(
        F.max(F.coalesce(on, F.lit(False)).cast("int")).alias("on_time"),
        F.max(F.coalesce(late, F.lit(False)).cast("int")).alias("late"),
        F.max(F.trim("carrier_id")).alias("carrier_id"),
        *[F.max(F.trim(c)).alias(c) for c in lane],
    )
    out = at_time.groupBy("load_id", "event_type").agg(
        F.max("event_at").alias("event_at"),
        F.max_by(F.struct("on_time", "late", "carrier_id", *lane), "event_at").alias("_l"),
    ).select("load_id", "event_type", "event_at", "_l.*")
    return out.select("load_id", "event_type", "event_at", month_start("event_at").alias("ship_month"),
                      "on_time", "late", "carrier_id", *lane)


# ---------------------------------------------------------------------------
# Reason overrides and customer service
# ---------------------------------------------------------------------------


def override_lookup(overrides: DataFrame) -> DataFrame:
    """One row per trimmed match key; each attribute comes from the latest row
    where it is present (ties: greatest value)."""
    ov = overrides.select(
        F.trim("match_key").alias("match_key"), "updated_at",
        F.trim("bucket").alias("bucket"), F.trim("reason").alias("reason"),
        F.trim("arrival_reason").alias("arrival_reason"),
    )

    def latest(c: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("updated_at"), F.col(c).alias("v")))).getField("v")

    return ov.groupBy("match_key").agg(*[latest(c).alias(c) for c in ("bucket", "reason", "arrival_reason")])


def override_probes() -> list[Column]:
    """The keys under which an order's load may have an override, the most precise first."""
    padded = F.when(F.length("load_id") < 10, F.lpad("load_id", 10, "0")).otherwise(F.col("load_id"))
    return [F.concat(F.col("order_id"), padded), F.col("order_id"), padded]


def final_reason_bucket(events: DataFrame, overrides: DataFrame) -> DataFrame:
    """Final on-time reason bucket per order and load.

    The manual override is probed by order plus zero-padded load, then by order,
    then by load; bucket and reason each take their first hit independently.
    """
    ev = with_load_key(events).select(
        F.trim("order_id").alias("order_id"), "load_id", "event_at", F.trim("reason_bucket").alias("bucket")
    )
    # the greatest (event time, bucket) pair: the latest time, then the greatest non-NULL bucket
    pairs = ev.groupBy("order_id", "load_id").agg(
        F.max(F.struct(F.col("event_at"), F.col("bucket"))).getField("bucket").alias("original_bucket")
    )
    out = join_cascade(pairs, ["order_id", "load_id"], override_lookup(overrides), "match_key", override_probes(), ["bucket", "reason"])
    return out.select(
        "order_id", "load_id", "original_bucket", F.col("bucket").alias("override_bucket"), F.col("reason").alias("override_reason"),
        F.coalesce("bucket", "original_bucket").alias("final_bucket"),
    )


def shipment_service_rate(events: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per load: customer-service measurability and the share of its orders whose
    final reason bucket is On Time."""
    ev = with_load_key(events)
    meas = ev.groupBy("load_id").agg(
        F.bool_or(
            F.coalesce(
                (F.trim("status") == "7") & F.col("scheduled_at").isNotNull()
                & F.col("tendered_at").isNotNull() & F.col("first_appt").isNotNull(),
                F.lit(False),
            )
        ).alias("measurable")
    )
    fb = final_reason_bucket(events, overrides)
    units = fb.groupBy("load_id").agg(
        F.count_distinct("order_id").alias("order_units"),
        F.count_distinct(F.when(F.upper("final_bucket") == "ON TIME", F.col("order_id"))).alias("on_time_units"),
    )
    out = meas.join(units, "load_id", "left")
    rate = F.when(F.col("measurable") & (F.col("order_units") > 0),
                  F.lit(100.0) * F.col("on_time_units") / F.col("order_units"))
    return out.select("load_id", "measurable", "order_units", "on_time_units", rate.alias("service_rate"))


def carrier_delivery_on_time(events: DataFrame) -> DataFrame:
    """Load score = greatest stage flag / greatest stage number, where a stage is
    on time if the latest arrival on its earliest rows is at or before their
    latest first appointment.  Two stages both on time score 0.5 by definition."""
    st = stage_verdicts(events)
    flag = F.coalesce((F.col("first_rows_arrived_max") <= F.col("first_rows_appt_max")).cast("int"), F.lit(0))
    agg = st.groupBy("load_id").agg(F.max(flag).alias("_flag"), F.max("stage").alias("max_stage"))
    return agg.select("load_id", "max_stage", (F.col("_flag") / F.col("max_stage")).cast("double").alias("score"))


# Deadline column of each delivery-measurement profile.
PROFILE_DEADLINES = {
    "APFD": "first_appt",
    "RDDAPF": "first_appt",
    "APF": "first_appt",
    "APLD": "last_appt",
    "RDDAPL": "last_appt",
    "APL": "last_appt",
    "RDD": "requested_to",
    "ORDD": "original_requested_to",
    "OTIF": "original_requested_to",
}


def profile_on_time(events: DataFrame, deadlines: dict[str, str] | None = None) -> DataFrame:
    """Per load and profile: 1 when the latest arrival met the profile's latest
    deadline, 0 when later, NULL when unknown or the profile is not listed."""
    deadlines = deadlines or PROFILE_DEADLINES
    ev = with_load_key(events).where(~is_missing("profile")).withColumn("profile", upper_trimmed("profile"))
    deadline = None
    for prof, col in deadlines.items():
        deadline = F.when(F.col("profile") == prof, F.col(col)) if deadline is None else deadline.when(F.col("profile") == prof, F.col(col))
    agg = ev.groupBy("load_id", "profile").agg(F.max("arrived_at").alias("_arr"), F.max(deadline).alias("_dl"))
    verdict = F.when(F.col("_arr") <= F.col("_dl"), F.lit(1)).when(F.col("_arr") > F.col("_dl"), F.lit(0))
    return agg.select("load_id", "profile", verdict.cast("int").alias("verdict"))


# ---------------------------------------------------------------------------
# Transit times
# ---------------------------------------------------------------------------


def stage_transit_hours(events: DataFrame) -> DataFrame:
    """Per load and stage: hours from the latest load end to the latest arrival,
    with the stage's lane; stages with a missing or negative time are left out."""
    ev = with_load_key(events)
    st = ev.groupBy("load_id", "stage").agg(
        F.max("load_end_at").alias("departed"), F.max("arrived_at").alias("arrived"),
        F.max(F.trim("ship_point")).alias("ship_point"), F.max(F.trim("ship_to")).alias("ship_to"),
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("departed"), F.col("arrived")) / F.lit(3_600_000_000.0)
    return st.withColumn("hours", hours).where(F.col("hours") >= 0)


def lane_transit_hours(events: DataFrame) -> DataFrame:
    """Transit-time statistics per origin and ship-to."""
    return stage_transit_hours(events).groupBy("ship_point", "ship_to").agg(
        F.count(F.lit(1)).alias("stages"), F.avg("hours").alias("avg_hours"),
        F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours"),
    )


def lane_transit_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile transit hours per lane.

    ``percentile_approx`` keeps a mergeable sketch per lane, so partial results
    are combined before the shuffle and a hot lane costs one sketch, not all of
    its rows.  Rank error is at most 1/accuracy of the lane's stage count.
    """
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    agg = stage_transit_hours(events).groupBy("ship_point", "ship_to").agg(
        F.count(F.lit(1)).alias("stages"), q.alias("_q")
    )
    return agg.select("ship_point", "ship_to", "stages", F.col("_q")[0].alias("median_hours"), F.col("_q")[1].alias("p90_hours"))


LANE_TRANSIT_HOURS_SQL = """
WITH st AS (
  SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, stage,
         max(load_end_at) AS departed, max(arrived_at) AS arrived,
         max(trim(ship_point)) AS ship_point, max(trim(ship_to)) AS ship_to
  FROM shipment_events GROUP BY 1, 2),
h AS (SELECT ship_point, ship_to, epoch_us(arrived - departed) / 3600000000.0 AS hours FROM st
      WHERE departed IS NOT NULL AND arrived IS NOT NULL)
SELECT ship_point, ship_to, count(*) AS stages, avg(hours)::DOUBLE AS avg_hours,
       min(hours)::DOUBLE AS min_hours, max(hours)::DOUBLE AS max_hours
FROM h WHERE hours >= 0 GROUP BY ship_point, ship_to
"""


def carrier_weekly_distinct_loads_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct loads per carrier and week (HyperLogLog++).

    Sketches merge map-side, so a dominant carrier costs one sketch per task.
    """
    ev = with_load_key(events)
    return ev.groupBy(F.trim("carrier_id").alias("carrier_id"), week_start("event_at").alias("week")).agg(
        F.approx_count_distinct("load_id", rsd).cast("double").alias("approx_loads")
    )


# ---------------------------------------------------------------------------
# Calendar and feed quality
# ---------------------------------------------------------------------------


def daily_shipment_spine(events: DataFrame) -> DataFrame:
    """Loads shipped per calendar day, with a row for every day of the span.

    The spine is generated from a one-row (min, max) aggregate, so its size is
    the number of days, independent of the data volume.
    """
    days = with_load_key(events).groupBy("load_id").agg(F.to_date(F.min("event_at")).alias("day"))
    counts = days.groupBy("day").agg(F.count(F.lit(1)).alias("loads"))
    bounds = days.agg(F.min("day").alias("start"), F.max("day").alias("stop"))
    spine = date_spine(bounds)
    return spine.join(counts, "day", "left").select("day", F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"))


def event_feed_quality(events: DataFrame) -> DataFrame:
    """Daily data-quality counts of the event feed by recorded date.

    Exact repeats are counted by fingerprint (with map-side combining), then
    summed per day; only the columns that the counts need move.
    """
    late = F.col("recorded_at") > F.col("event_at") + F.expr("INTERVAL 24 HOURS")
    invalid = ~F.coalesce(F.length(F.trim("shipment_id")) >= 2, F.lit(False))
    rows = events.select("recorded_at", "event_at", "shipment_id", row_print(events).alias("_print"))
    grouped = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.groupBy(F.to_date("recorded_at").alias("recorded_day")).agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.coalesce(late, F.lit(False)), F.col("_n")).otherwise(0)).alias("late_rows"),
        F.sum(F.when(invalid, F.col("_n")).otherwise(0)).alias("invalid_id_rows"),
    )


EVENT_FEED_QUALITY_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM shipment_events GROUP BY ALL)
SELECT CAST(recorded_at AS DATE) AS recorded_day, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeated_rows,
       sum(CASE WHEN recorded_at > event_at + INTERVAL 24 HOUR THEN n ELSE 0 END)::BIGINT AS late_rows,
       sum(CASE WHEN coalesce(length(trim(shipment_id)) >= 2, false) THEN 0 ELSE n END)::BIGINT AS invalid_id_rows
FROM g GROUP BY 1
"""

DAILY_SHIPMENT_SPINE_SQL = """
WITH d AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, CAST(min(event_at) AS DATE) AS day
           FROM shipment_events GROUP BY 1),
c AS (SELECT day, count(*) AS loads FROM d GROUP BY day),
s AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d HAVING min(day) IS NOT NULL)
SELECT s.day, coalesce(c.loads, 0)::BIGINT AS loads FROM s LEFT JOIN c ON s.day = c.day
"""


# ---------------------------------------------------------------------------
# DuckDB statements of the per-load reports, used as independent checks
# ---------------------------------------------------------------------------

STAGE_APPOINTMENTS_SQL = """
WITH ev AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, * FROM shipment_events),
b AS (SELECT load_id, stage, min(event_at) AS t0, max(event_at) AS t1 FROM ev GROUP BY load_id, stage),
s AS (
  SELECT b.load_id, b.stage,
         min(e.first_appt) FILTER (WHERE e.event_at = b.t0) AS first_appt,
         min(e.planned_end) FILTER (WHERE e.event_at = b.t0) AS first_planned_end,
         max(e.planned_end) FILTER (WHERE e.event_at = b.t1) AS last_planned_end
  FROM ev e JOIN b ON e.load_id = b.load_id AND e.stage = b.stage GROUP BY b.load_id, b.stage)
SELECT *, CASE WHEN last_planned_end IS NOT NULL AND first_planned_end IS NOT NULL
               THEN last_planned_end <> first_planned_end END AS rescheduled
FROM s
"""

LOAD_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM shipment_events),
ev AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, * FROM d),
t AS (SELECT load_id, max(event_at) AS t1 FROM ev GROUP BY load_id)
SELECT e.load_id,
       max(trim(service)) FILTER (WHERE e.event_at = t.t1) AS service,
       CAST(count(DISTINCT trim(ship_to)) + max(CASE WHEN ship_to IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS stop_count,
       max(planned_end) AS latest_planned_end,
       CASE WHEN max(upper(trim(auction))) IN ('YES', 'NO') THEN max(upper(trim(auction))) END AS auction,
       count(*) AS event_rows
FROM ev e JOIN t ON e.load_id = t.load_id GROUP BY e.load_id
"""

FINAL_STOP_SQL = """
WITH ev AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, stage, event_at, trim(ship_to) AS ship_to
            FROM shipment_events),
s AS (SELECT load_id, max(stage) AS final_stage FROM ev GROUP BY load_id),
t AS (SELECT ev.load_id, max(event_at) AS t1 FROM ev JOIN s ON ev.load_id = s.load_id AND ev.stage = s.final_stage
      GROUP BY ev.load_id),
f AS (SELECT ev.load_id, max(ev.stage) AS final_stage, max(ship_to) AS final_ship_to
      FROM ev JOIN s ON ev.load_id = s.load_id AND ev.stage = s.final_stage
      JOIN t ON ev.load_id = t.load_id AND ev.event_at = t.t1 GROUP BY ev.load_id)
SELECT load_id, final_stage, final_ship_to,
       CASE WHEN regexp_matches(final_ship_to, '^[0-9]') THEN 'customer' ELSE 'interplant' END AS freight_class
FROM f
"""

LOADING_VERDICTS_SQL = """
WITH ev AS (
  SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, on_time, late, ready_at, load_end_at,
         CASE WHEN ship_condition IS NULL OR trim(ship_condition) = '' OR upper(trim(ship_condition)) = 'NULL'
              THEN 0 ELSE on_time END AS a,
         CASE WHEN status IS NULL OR trim(status) = '' OR upper(trim(status)) = 'NULL' THEN 0 ELSE late END AS b
  FROM shipment_events),
g AS (SELECT load_id, max(on_time) AS num, max(a + b) AS den,
             bool_or(ready_at IS NOT NULL OR load_end_at IS NOT NULL) AS measurable FROM ev GROUP BY load_id),
p AS (SELECT load_id, measurable, CASE WHEN den <> 0 THEN 100.0 * num / den END::DOUBLE AS loading_pct FROM g)
SELECT load_id, loading_pct,
       CASE WHEN measurable AND loading_pct = 100 THEN 'on_time' WHEN measurable AND loading_pct < 100 THEN 'late' END AS verdict
FROM p
"""

INTERPLANT_ARRIVAL_VERDICTS_SQL = """
WITH r AS (
  SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, event_at, reason_bucket
  FROM shipment_events
  WHERE (NOT coalesce(regexp_matches(trim(ship_to), '^[0-9]'), false) OR coalesce(upper(trim(freight_code)) = 'E', false))
    AND arrived_at IS NOT NULL AND (first_appt IS NOT NULL OR requested_to IS NOT NULL)),
t AS (SELECT load_id, max(event_at) AS t1 FROM r GROUP BY load_id),
l AS (SELECT r.* FROM r JOIN t ON r.load_id = t.load_id AND r.event_at = t.t1)
SELECT load_id,
       CASE WHEN bool_or(coalesce(upper(trim(reason_bucket)) = 'ON TIME', false)) THEN 'on_time'
            WHEN bool_or(NOT (reason_bucket IS NULL OR trim(reason_bucket) = '' OR upper(trim(reason_bucket)) = 'NULL')) THEN 'late'
       END AS verdict
FROM l GROUP BY load_id
"""

FINAL_REASON_BUCKET_SQL = """
WITH ev AS (SELECT trim(order_id) AS order_id, regexp_replace(trim(shipment_id), '^0+', '') AS load_id, event_at,
                   trim(reason_bucket) AS bucket FROM shipment_events),
t AS (SELECT order_id, load_id, max(event_at) AS t1 FROM ev GROUP BY order_id, load_id),
p AS (SELECT ev.order_id, ev.load_id, max(bucket) FILTER (WHERE ev.event_at = t.t1) AS original_bucket
      FROM ev JOIN t ON ev.order_id = t.order_id AND ev.load_id = t.load_id GROUP BY ev.order_id, ev.load_id),
o AS (SELECT trim(match_key) AS k, updated_at, trim(bucket) AS bucket, trim(reason) AS reason FROM reason_overrides),
ob AS (SELECT k, bucket FROM o WHERE bucket IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY updated_at DESC, bucket DESC) = 1),
orr AS (SELECT k, reason FROM o WHERE reason IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY updated_at DESC, reason DESC) = 1),
q AS (SELECT *, CASE WHEN length(load_id) < 10 THEN lpad(load_id, 10, '0') ELSE load_id END AS padded FROM p)
SELECT q.order_id, q.load_id, q.original_bucket,
       coalesce(b1.bucket, b2.bucket, b3.bucket) AS override_bucket,
       coalesce(r1.reason, r2.reason, r3.reason) AS override_reason,
       coalesce(b1.bucket, b2.bucket, b3.bucket, q.original_bucket) AS final_bucket
FROM q
LEFT JOIN ob b1 ON b1.k = q.order_id || q.padded LEFT JOIN ob b2 ON b2.k = q.order_id LEFT JOIN ob b3 ON b3.k = q.padded
LEFT JOIN orr r1 ON r1.k = q.order_id || q.padded LEFT JOIN orr r2 ON r2.k = q.order_id LEFT JOIN orr r3 ON r3.k = q.padded
"""

SHIPMENT_SERVICE_RATE_SQL = """
WITH m AS (
  SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id,
         bool_or(coalesce(trim(status) = '7' AND scheduled_at IS NOT NULL AND tendered_at IS NOT NULL
                          AND first_appt IS NOT NULL, false)) AS measurable
  FROM shipment_events GROUP BY 1),
f AS (""" + FINAL_REASON_BUCKET_SQL + """),
u AS (SELECT load_id, count(DISTINCT order_id) AS order_units,
             count(DISTINCT order_id) FILTER (WHERE upper(final_bucket) = 'ON TIME') AS on_time_units
      FROM f GROUP BY load_id)
SELECT m.load_id, m.measurable, u.order_units, u.on_time_units,
       CASE WHEN m.measurable THEN 100.0 * u.on_time_units / u.order_units END::DOUBLE AS service_rate
FROM m LEFT JOIN u ON m.load_id = u.load_id
"""

CARRIER_DELIVERY_ON_TIME_SQL = """
WITH ev AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, * FROM shipment_events),
b AS (SELECT load_id, stage, min(event_at) AS t0 FROM ev GROUP BY load_id, stage),
s AS (SELECT b.load_id, b.stage,
             CASE WHEN max(e.arrived_at) <= max(e.first_appt) THEN 1 ELSE 0 END AS flag
      FROM ev e JOIN b ON e.load_id = b.load_id AND e.stage = b.stage AND e.event_at = b.t0
      GROUP BY b.load_id, b.stage)
SELECT load_id, max(stage) AS max_stage, CAST(max(flag) AS DOUBLE) / max(stage) AS score FROM s GROUP BY load_id
"""

PROFILE_ON_TIME_SQL = """
WITH ev AS (
  SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, upper(trim(profile)) AS profile, arrived_at,
         CASE WHEN upper(trim(profile)) IN ('APFD', 'RDDAPF', 'APF') THEN first_appt
              WHEN upper(trim(profile)) IN ('APLD', 'RDDAPL', 'APL') THEN last_appt
              WHEN upper(trim(profile)) = 'RDD' THEN requested_to
              WHEN upper(trim(profile)) IN ('ORDD', 'OTIF') THEN original_requested_to END AS deadline
  FROM shipment_events
  WHERE NOT (profile IS NULL OR trim(profile) = '' OR upper(trim(profile)) = 'NULL'))
SELECT load_id, profile,
       CASE WHEN max(arrived_at) <= max(deadline) THEN 1 WHEN max(arrived_at) > max(deadline) THEN 0 END::INTEGER AS verdict
FROM ev GROUP BY load_id, profile
"""

LATE_CAUSE_BREAKDOWN_SQL = """
WITH ev AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, * FROM shipment_events),
b AS (SELECT load_id, stage, min(event_at) AS t0, max(event_at) AS t1 FROM ev GROUP BY load_id, stage),
s AS (
  SELECT b.load_id, b.stage,
         coalesce(min(e.first_appt) FILTER (WHERE e.event_at = b.t0), max(e.requested_to)) AS deadline,
         max(e.arrived_at) AS arr, max(trim(e.carrier_id)) AS carrier_id,
         max(trim(e.reason_bucket)) FILTER (WHERE e.event_at = b.t1 AND trim(e.reason_bucket) <> '') AS cause
  FROM ev e JOIN b ON e.load_id = b.load_id AND e.stage = b.stage GROUP BY b.load_id, b.stage),
l AS (SELECT carrier_id, coalesce(cause, 'Unknown') AS cause, load_id FROM s WHERE arr > deadline),
g AS (SELECT carrier_id, cause, count(*) AS late_stages, count(DISTINCT load_id) AS late_loads FROM l GROUP BY ALL)
SELECT *, 100.0 * late_stages / sum(late_stages) OVER (PARTITION BY carrier_id) AS share_pct FROM g
"""

LOADING_ON_TIME_MART_SQL = """
WITH ev AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, upper(trim(event_type)) AS et, *
            FROM shipment_events),
kids AS (SELECT DISTINCT regexp_replace(trim(child_shipment_id), '^0+', '') AS k FROM shipment_events
         WHERE child_shipment_id IS NOT NULL),
k AS (SELECT * FROM ev WHERE stage = 1 AND et IN ('PICKCI', 'PICKCO') AND event_at IS NOT NULL AND ready_at IS NOT NULL
        AND load_end_at IS NOT NULL
        AND NOT (delay_reason IS NULL OR trim(delay_reason) = '' OR upper(trim(delay_reason)) = 'NULL')
        AND load_id NOT IN (SELECT k FROM kids)),
t AS (SELECT load_id, et, max(event_at) AS t1 FROM k GROUP BY ALL)
SELECT k.load_id, k.et AS event_type, t.t1 AS event_at, CAST(date_trunc('month', t.t1) AS DATE) AS ship_month,
       max(CASE WHEN length(trim(ship_condition)) >= 2 AND on_time > 0 THEN 1 ELSE 0 END)::INTEGER AS on_time,
       max(CASE WHEN late > 0 AND NOT (loading_status IS NULL OR trim(loading_status) = ''
                 OR upper(trim(loading_status)) = 'NULL') THEN 1 ELSE 0 END)::INTEGER AS late,
       max(trim(carrier_id)) AS carrier_id
FROM k JOIN t ON k.load_id = t.load_id AND k.et = t.et AND k.event_at = t.t1
GROUP BY k.load_id, k.et, t.t1
"""

SHIPMENT_EVENTS_CONFORM_SQL = """
WITH d AS (SELECT DISTINCT * FROM shipment_events WHERE length(trim(shipment_id)) >= 2),
t AS (SELECT *, trim(ship_time) AS tt FROM d)
SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id,
       CASE WHEN trim(child_shipment_id) <> '' THEN regexp_replace(trim(child_shipment_id), '^0+', '') END AS child_load_id,
       trim(order_id) AS order_id, stage, upper(trim(event_type)) AS event_type, event_at, recorded_at,
       CAST(try_strptime(trim(ship_date) || ' ' ||
            CASE WHEN tt IS NULL OR tt = '' THEN '00:00:00'
                 WHEN substr(tt, 3, 1) = ':' THEN tt
                 ELSE substr(tt, 1, 2) || ':' || substr(tt, 3, 2) || ':' || substr(tt, 5, 2) END,
            '%d/%m/%Y %H:%M:%S') AS TIMESTAMP) AS ship_at,
       trim(carrier_id) AS carrier_id, trim(ship_to) AS ship_to,
       CASE WHEN regexp_matches(trim(ship_to), '^[0-9]') THEN 'customer' ELSE 'interplant' END AS freight_class,
       CASE WHEN upper(trim(measurable)) = 'Y' THEN true WHEN upper(trim(measurable)) = 'N' THEN false END AS measurable,
       CASE WHEN distance < 250 THEN 1 WHEN distance < 500 THEN 2 WHEN distance < 1000 THEN 3
            WHEN distance IS NOT NULL THEN 4 END AS distance_band
FROM t
"""


def pickup_dwell_by_site(events: DataFrame) -> DataFrame:
    """Time trucks spend at the shipping site: per shipping point and month, the
    hours from a load's first stage-one pickup check-in to its last stage-one
    pickup check-out.

    Loads are reduced to one row (check-in, check-out, site) before grouping
    by site, so a busy site costs partial aggregates, not its events.  Loads
    without both events, or checking out before checking in, are left out.
    The month is that of the check-in.
    """
    ev = with_load_key(events).where(F.col("stage") == 1)
    et = upper_trimmed("event_type")
    per_load = ev.groupBy("load_id").agg(
        F.min(F.when(et == "PICKCI", F.col("event_at"))).alias("check_in"),
        F.max(F.when(et == "PICKCO", F.col("event_at"))).alias("check_out"),
        F.max(F.trim("ship_point")).alias("ship_point"),
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("check_in"), F.col("check_out")) / F.lit(3_600_000_000.0)
    dwell = per_load.withColumn("hours", hours).where(F.col("hours") >= 0)
    return dwell.groupBy("ship_point", month_start("check_in").alias("month")).agg(
        F.count(F.lit(1)).alias("loads"), F.avg("hours").alias("avg_hours"), F.median("hours").alias("median_hours"),
        F.max("hours").alias("max_hours"),
    )


PICKUP_DWELL_BY_SITE_SQL = """
WITH l AS (
  SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id,
         min(event_at) FILTER (WHERE upper(trim(event_type)) = 'PICKCI') AS check_in,
         max(event_at) FILTER (WHERE upper(trim(event_type)) = 'PICKCO') AS check_out,
         max(trim(ship_point)) AS ship_point
  FROM shipment_events WHERE stage = 1 GROUP BY 1),
d AS (SELECT ship_point, CAST(date_trunc('month', check_in) AS DATE) AS month,
             epoch_us(check_out - check_in) / 3600000000.0 AS hours FROM l
      WHERE check_in IS NOT NULL AND check_out IS NOT NULL)
SELECT ship_point, month, count(*) AS loads, avg(hours)::DOUBLE AS avg_hours, median(hours)::DOUBLE AS median_hours,
       max(hours)::DOUBLE AS max_hours
FROM d WHERE hours >= 0 GROUP BY ALL
"""


def dock_occupancy_by_day(events: DataFrame) -> DataFrame:
    """Trucks at each shipping point per calendar day: how many came by or stayed, and the most at one moment.

    A truck stands there from its load's first stage-one check-in until just
    before its last check-out.  Stays are cut at midnight, and each site's day
    is counted by itself, so a busy site's years never meet in one task.
    """
    event = upper_trimmed("event_type")
    stays = with_load_key(events).where(F.col("stage") == 1).groupBy("load_id", F.trim("ship_point").alias("ship_point")).agg(
        F.min(F.when(event == "PICKCI", F.col("event_at"))).alias("begin"),
        F.max(F.when(event == "PICKCO", F.col("event_at"))).alias("end")).where("end > begin")
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    days = stays.withColumn("day", F.explode(F.sequence(F.to_date("begin"), last_day)))
    midnight, next_midnight = (F.col(name).cast("timestamp_ntz") for name in ("day", "next_day"))
    days = days.withColumn("next_day", F.date_add("day", 1))
    arrives = F.struct(F.greatest("begin", midnight).alias("at"), F.lit(1).alias("change"))
    leaves = F.when(F.col("end") < next_midnight, F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = days.select("ship_point", "day", F.explode(F.array_compact(F.array(arrives, leaves))).alias("c")).groupBy(
        "ship_point", "day", "c.at").agg(F.sum("c.change").alias("change"), F.count_if(F.col("c.change") > 0).alias("arrived"))
    so_far = Window.partitionBy("ship_point", "day").orderBy("at")
    present = changes.withColumn("present", F.sum("change").over(so_far))
    return present.groupBy("ship_point", "day").agg(
        F.sum("arrived").alias("trucks"), F.max("present").alias("peak_trucks"),
        F.min_by("at", F.struct(-F.col("present"), "at")).alias("peak_at"))


DOCK_OCCUPANCY_BY_DAY_SQL = """
WITH s AS (SELECT ltrim(trim(shipment_id), '0') load_id, trim(ship_point) ship_point,
                  min(event_at) FILTER (upper(trim(event_type)) = 'PICKCI') a, max(event_at) FILTER (upper(trim(event_type)) = 'PICKCO') b
           FROM shipment_events WHERE stage = 1 GROUP BY 1, 2 HAVING b > a),
     d AS (SELECT ship_point, CAST(unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS date) AS day, a, b FROM s),
     c AS (SELECT ship_point, day, greatest(a, CAST(day AS timestamp)) a, b FROM d),
     n AS (SELECT m.ship_point, m.day, m.a, (SELECT count(*) FROM c o WHERE o.ship_point = m.ship_point AND o.day = m.day AND o.a <= m.a AND o.b > m.a) n FROM c m)
SELECT ship_point, day, count(*) trucks, max(n) peak_trucks, min_by(a, (-n, a)) peak_at FROM n GROUP BY 1, 2
"""
