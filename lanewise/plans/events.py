"""Shipment-event facts shared by the on-time reports.

Shipment events are the largest input.  Per-stage facts are reduced with
aggregations that combine rows on the map side before the first exchange, so
repeated rows and same-time events shrink the shuffle, and a row repeated
many times cannot pile up in one task.  Loads are high-cardinality and
small, so grouping by load stays balanced even when one carrier or ship-to
carries a large share of the events; grouping by carrier, lane or week only
happens after the reduction to one row per load or stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.dates import combine_date_time
from lanewise.functions.numbers import bin_values
from lanewise.functions.text import is_present_id, load_key, upper_trimmed


def with_load_key(events: DataFrame, id_col: str = "shipment_id") -> DataFrame:
    """Add ``load_id``: the id trimmed, all leading zeros removed."""
    return events.withColumn("load_id", load_key(id_col))


def _blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


def stage_facts(events: DataFrame) -> DataFrame:
    """One row per (load, stage) with the facts the on-time reports read.

    * ``first_event_at`` / ``last_event_at``: the stage's earliest / latest event time
    * ``load_first_event_at``: the load's earliest event time
    * ``first_appt``, ``first_planned_end``: least non-NULL value on the rows at
      the earliest event time (a NULL there is not replaced by later rows)
    * ``first_rows_appt_max``, ``first_rows_arrived_max``: greatest values on those rows
    * ``last_planned_end``: greatest non-NULL planned end on the rows at the latest event time
    * ``requested_to``, ``arrived_at``, ``load_end_at``: greatest over the stage
    * ``carrier_id``, ``ship_point``, ``ship_to``, ``origin_zone``, ``service``:
      greatest trimmed value over the stage
    * ``last_bucket``: greatest non-blank trimmed reason bucket on the latest rows

    Built as two aggregations: first per (load, stage, event time), which
    combines repeated rows and same-time events on the map side before any
    exchange, then per (load, stage), where the first and last event times are
    unique and ``min_by``/``max_by`` pick their values.  However many copies
    of one row the input holds, no task receives more than one per map task.
    """
    ev = with_load_key(events).select(
        "load_id", "stage", "event_at", "first_appt", "planned_end", "requested_to", "arrived_at",
        "load_end_at", F.trim("carrier_id").alias("carrier_id"), F.trim("ship_point").alias("ship_point"),
        F.trim("ship_to").alias("ship_to"), _blank_to_null(F.col("reason_bucket")).alias("bucket"),
        F.trim("origin_zone").alias("origin_zone"), F.trim("service").alias("service"),
    )
    at_time = ev.groupBy("load_id", "stage", "event_at").agg(
        F.min("first_appt").alias("fa_min"), F.max("first_appt").alias("fa_max"),
        F.max("arrived_at").alias("arr"), F.min("planned_end").alias("pe_min"), F.max("planned_end").alias("pe_max"),
        F.max("requested_to").alias("req"), F.max("load_end_at").alias("le"),
        F.max("carrier_id").alias("carrier_id"), F.max("ship_point").alias("ship_point"),
        F.max("ship_to").alias("ship_to"), F.max("bucket").alias("bucket"),
        F.max("origin_zone").alias("origin_zone"), F.max("service").alias("service"),
    )
    t = F.col("event_at")
    stages = at_time.groupBy("load_id", "stage").agg(
        F.min(t).alias("first_event_at"),
        F.max(t).alias("last_event_at"),
        F.min_by("fa_min", t).alias("first_appt"),
        F.min_by("fa_max", t).alias("first_rows_appt_max"),
        F.min_by("arr", t).alias("first_rows_arrived_max"),
        F.min_by("pe_min", t).alias("first_planned_end"),
        F.max_by("pe_max", t).alias("last_planned_end"),
        F.max("req").alias("requested_to"),
        F.max("arr").alias("arrived_at"),
        F.max("le").alias("load_end_at"),
        F.max("carrier_id").alias("carrier_id"),
        F.max("ship_point").alias("ship_point"),
        F.max("ship_to").alias("ship_to"),
        F.max_by("bucket", t).alias("last_bucket"),
        F.max("origin_zone").alias("origin_zone"),
        F.max("service").alias("service"),
    )
    return stages.withColumn("load_first_event_at", F.min("first_event_at").over(Window.partitionBy("load_id")))


def arrival_verdict(arrived: Column, deadline: Column) -> Column:
    """'on_time' when arrived <= deadline (equal counts as on time), 'late' when
    greater, NULL when either is unknown."""
    return F.when(arrived <= deadline, F.lit("on_time")).when(arrived > deadline, F.lit("late"))


def stage_verdicts(events: DataFrame) -> DataFrame:
    """Stage facts plus the arrival deadline and verdict.

    The deadline is the first appointment on the stage's earliest rows, or,
    when that is NULL, the stage's latest requested delivery time; a stage whose
    earliest rows lack an appointment uses the requested time even if later
    rows carry one.
    """
    facts = stage_facts(events)
    deadline = F.coalesce(F.col("first_appt"), F.col("requested_to"))
    return facts.withColumn("deadline", deadline).withColumn(
        "verdict", arrival_verdict(F.col("arrived_at"), F.col("deadline"))
    )


def conform_events(events: DataFrame) -> DataFrame:
    """Valid, de-duplicated events with normalized ids and codes and parsed ship time.

    Rows whose trimmed shipment id has fewer than two characters are dropped,
    then exact repeated rows; ids and codes are normalized afterwards, so
    outputs may repeat where inputs differed only in dropped columns.
    """
    valid = events.where(is_present_id("shipment_id")).distinct()
    child = load_key("child_shipment_id")
    return valid.select(
        load_key("shipment_id").alias("load_id"),
        F.when(F.trim("child_shipment_id") != "", child).alias("child_load_id"),
        F.trim("order_id").alias("order_id"),
        "stage",
        upper_trimmed("event_type").alias("event_type"),
        "event_at",
        "recorded_at",
        combine_date_time("ship_date", "ship_time").alias("ship_at"),
        F.trim("carrier_id").alias("carrier_id"),
        F.trim("ship_to").alias("ship_to"),
        freight_class(F.col("ship_to")).alias("freight_class"),
        F.when(upper_trimmed("measurable") == "Y", F.lit(True))
        .when(upper_trimmed("measurable") == "N", F.lit(False)).alias("measurable"),
        bin_values("distance", (250, 500, 1000)).alias("distance_band"),
    )


def freight_class(ship_to: Column) -> Column:
    """'customer' when the trimmed ship-to starts with a digit, else 'interplant'."""
    return F.when(F.coalesce(F.trim(ship_to).rlike("^[0-9]"), F.lit(False)), F.lit("customer")).otherwise(
        F.lit("interplant")
    )
