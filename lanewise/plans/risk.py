"""Late-arrival risk per load, learned from earlier loads' outcomes.

The model is a smoothed naive-Bayes score over three factors (carrier, lane,
service).  For each factor value it keeps late and measured load counts per
month; a load is scored only from months *before* its own ship month, so the
score never sees its own or later outcomes.  Counts are aggregated per
(factor value, month) before any window, and the running totals are windows
over those monthly rows, so a carrier that moves a third of all loads costs a
few hundred monthly rows, not a third of the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.dates import month_start
from lanewise.plans.events import stage_verdicts

# Pseudo-count of the prior: how many loads a factor value needs before its
# own late rate outweighs the overall rate.
PRIOR_WEIGHT = 20.0

FACTORS = {
    "carrier": ["carrier_id"],
    "lane": ["ship_point", "ship_to"],
    "service": ["service"],
}


def load_outcomes(events: DataFrame) -> DataFrame:
    """Per load: ship month, carrier, lane, service, and whether it was measured
    and late on arrival (any late stage)."""
    st = stage_verdicts(events)
    per_load = st.groupBy("load_id").agg(
        month_start(F.min("load_first_event_at")).alias("month"),
        F.max("carrier_id").alias("carrier_id"), F.max("ship_point").alias("ship_point"),
        F.max("ship_to").alias("ship_to"), F.max("service").alias("service"),
        F.max(F.col("verdict").isNotNull().cast("int")).alias("measured"),
        F.max((F.col("verdict") == "late").cast("int")).alias("late"),
    )
    return per_load.withColumn("late", F.coalesce("late", F.lit(0)))


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def prior_rates(outcomes: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Late and measured load counts of a factor value over all months before each
    month in which the value has a load."""
    # every (value, month) with a load gets a row, so each load finds its running totals
    monthly = outcomes.groupBy(*keys, "month").agg(
        F.sum(F.col("late") * F.col("measured")).alias("_l"), F.sum("measured").alias("_n")
    )
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return monthly.select(
        *keys, "month",
        F.coalesce(F.sum("_l").over(w), F.lit(0)).alias(f"{name}_late"),
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias(f"{name}_n"),
    )


def late_arrival_risk(events: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> DataFrame:
    """Risk score in (0, 1) for every load, from earlier months' outcomes.

    A factor value first seen in a later month contributes nothing until then.
    The overall rate is also taken from earlier months only.
    """
    out = load_outcomes(events)
    overall_m = out.where(F.col("measured") == 1).groupBy("month").agg(
        F.sum("late").alias("_l"), F.count(F.lit(1)).alias("_n"))
    w_all = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    # One row per month: the ordered window runs over a calendar-sized frame.
    overall = overall_m.select(
        "month", F.coalesce(F.sum("_l").over(w_all), F.lit(0)).alias("all_late"),
        F.coalesce(F.sum("_n").over(w_all), F.lit(0)).alias("all_n"))
    scored = out.join(F.broadcast(overall), "month", "left")
    p0 = (F.coalesce("all_late", F.lit(0)) + F.lit(1.0)) / (F.coalesce("all_n", F.lit(0)) + F.lit(2.0))
    scored = scored.withColumn("base_rate", p0)
    score = _logit(F.col("base_rate"))
    for name, keys in FACTORS.items():
        rates = prior_rates(out, keys, name)
        scored = scored.join(rates, keys + ["month"], "left")
        l, n = F.coalesce(F.col(f"{name}_late"), F.lit(0)), F.coalesce(F.col(f"{name}_n"), F.lit(0))
        rate = (l + F.lit(prior_weight) * F.col("base_rate")) / (n + F.lit(prior_weight))
        score = score + (_logit(rate) - _logit(F.col("base_rate")))
    risk = F.lit(1.0) / (F.lit(1.0) + F.exp(-score))
    return scored.select(
        "load_id", "month", "carrier_id", "ship_point", "ship_to", "service",
        risk.alias("late_risk"), F.col("late").cast("boolean").alias("was_late"), F.col("measured").cast("boolean").alias("was_measured"),
    )
