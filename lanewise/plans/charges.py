"""Freight cost reports from charge lines.

Charge lines are re-sent, so every report first removes exact repeats.  The
tables promise that lines equal in ``charge_id`` are copies, so repeats are
removed over ``charge_id`` plus only the columns a report reads: the result is
the same as a whole-row distinct while the exchange carries fewer bytes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.dates import days_between, month_label, month_start
from lanewise.functions.text import load_key, upper_trimmed
from lanewise.plans.tenders import accepted_last_rows, distinct_tenders

MONEY_COLUMNS = ["total", "adjustment", "accrual", "contract", "post_charge", "spot", "misc"]


def distinct_charges(charges: DataFrame, cols: list[str]) -> DataFrame:
    """Repeated charge lines counted once, keeping ``charge_id`` and ``cols``."""
    keep = ["charge_id"] + [c for c in cols if c != "charge_id"]
    return charges.select(*keep).distinct()


def freight_audit_mart(charges: DataFrame) -> DataFrame:
    """Charge costs per load, carrier, charge code and kind, and goods-issue month,
    with load totals, delivery counts and maxima.

    Lines are co-located by load once; the group sums and the load-wide totals
    are then computed without another exchange.  Costs are conserved: the
    output total equals the total of the distinct input lines.
    """
    cols = ["shipment_id", "carrier_id", "charge_code", "charge_kind", "goods_issue", "goods_receipt",
            "delivery_id", "weight", "volume", "distance"] + MONEY_COLUMNS
    lines = distinct_charges(charges, cols).select(
        load_key("shipment_id").alias("load_id"),
        F.trim("carrier_id").alias("carrier_id"),
        upper_trimmed("charge_code").alias("charge_code"),
        F.trim("charge_kind").alias("charge_kind"),
        month_start("goods_issue").alias("month"),
        F.trim("delivery_id").alias("delivery_id"),
        days_between("goods_receipt", "goods_issue").alias("days"),
        "weight", "volume", "distance", *MONEY_COLUMNS,
    )
    keys = ["load_id", "carrier_id", "charge_code", "charge_kind", "month"]
    groups = lines.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in MONEY_COLUMNS],
        F.max("weight").alias("max_weight"), F.max("volume").alias("max_volume"),
        F.max("distance").alias("max_distance"), F.max("days").alias("max_days"),
    )
    per_load = lines.groupBy("load_id").agg(
        F.sum("total").alias("load_total"), F.count_distinct("delivery_id").alias("deliveries")
    )
    out = groups.join(per_load, "load_id")
    return out.select(
        *keys, month_label("month").alias("month_label"), *MONEY_COLUMNS, "load_total", "deliveries",
        "max_weight", "max_volume", "max_distance", "max_days",
    )


FREIGHT_AUDIT_MART_SQL = """
WITH l AS (
  SELECT DISTINCT * FROM charges),
k AS (
  SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, trim(carrier_id) AS carrier_id,
         upper(trim(charge_code)) AS charge_code, trim(charge_kind) AS charge_kind,
         CAST(date_trunc('month', goods_issue) AS DATE) AS month, trim(delivery_id) AS delivery_id,
         (goods_receipt - goods_issue) AS days, weight, volume, distance,
         total, adjustment, accrual, contract, post_charge, spot, misc FROM l),
g AS (
  SELECT load_id, carrier_id, charge_code, charge_kind, month,
         sum(total) AS total, sum(adjustment) AS adjustment, sum(accrual) AS accrual, sum(contract) AS contract,
         sum(post_charge) AS post_charge, sum(spot) AS spot, sum(misc) AS misc,
         max(weight) AS max_weight, max(volume) AS max_volume, max(distance) AS max_distance,
         max(days)::INTEGER AS max_days
  FROM k GROUP BY ALL),
t AS (SELECT load_id, sum(total) AS load_total, count(DISTINCT delivery_id) AS deliveries FROM k GROUP BY load_id)
SELECT g.load_id, carrier_id, charge_code, charge_kind, month,
       CASE WHEN month IS NOT NULL THEN upper(strftime(month, '%b')) || ' ' || strftime(month, '%Y') END AS month_label,
       total, adjustment, accrual, contract, post_charge, spot, misc, load_total, deliveries,
       max_weight, max_volume, max_distance, max_days
FROM g JOIN t ON g.load_id = t.load_id
"""


def spot_share_by_lane_month(charges: DataFrame) -> DataFrame:
    """Spot versus contract spend per origin zone, destination country and month."""
    lines = distinct_charges(charges, ["origin_zone", "dest_country", "goods_issue", "spot", "contract"])
    out = lines.groupBy(
        F.trim("origin_zone").alias("origin_zone"), upper_trimmed("dest_country").alias("dest_country"),
        month_start("goods_issue").alias("month"),
    ).agg(F.sum("spot").alias("spot"), F.sum("contract").alias("contract"))
    both = F.col("spot") + F.col("contract")
    return out.withColumn("spot_pct", F.when(both != 0, (F.lit(100) * F.col("spot") / both).cast("double")))


SPOT_SHARE_BY_LANE_MONTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM charges),
g AS (SELECT trim(origin_zone) AS origin_zone, upper(trim(dest_country)) AS dest_country,
             CAST(date_trunc('month', goods_issue) AS DATE) AS month, sum(spot) AS spot, sum(contract) AS contract
      FROM l GROUP BY ALL)
SELECT *, CASE WHEN spot + contract <> 0 THEN CAST(100 * spot AS DOUBLE) / CAST(spot + contract AS DOUBLE) END AS spot_pct FROM g
"""


def top_lanes_by_spend(charges: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` origin-zone to destination-country lanes with the greatest spend
    in each month.

    Spend is aggregated per (month, lane) first; the per-month ranking then runs
    over lane totals only, and Spark applies the rank limit inside each
    partition before the final ranking.
    """
    lines = distinct_charges(charges, ["origin_zone", "dest_country", "goods_issue", "total"])
    oz, dc = F.trim("origin_zone"), upper_trimmed("dest_country")
    lanes = lines.where(
        oz.isNotNull() & (oz != "") & dc.isNotNull() & (dc != "") & F.col("goods_issue").isNotNull()
    ).groupBy(month_start("goods_issue").alias("month"), oz.alias("origin_zone"), dc.alias("dest_country")).agg(
        F.sum("total").alias("spend")
    ).where(F.col("spend").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("spend").desc(), F.col("origin_zone"), F.col("dest_country"))
    ranked = lanes.withColumn("spend_rank", F.row_number().over(w)).where(F.col("spend_rank") <= n)
    return ranked.select("month", "spend_rank", "origin_zone", "dest_country", "spend")


TOP_LANES_BY_SPEND_SQL = """
WITH l AS (SELECT DISTINCT * FROM charges),
g AS (SELECT CAST(date_trunc('month', goods_issue) AS DATE) AS month, trim(origin_zone) AS origin_zone,
             upper(trim(dest_country)) AS dest_country, sum(total) AS spend
      FROM l WHERE trim(origin_zone) <> '' AND trim(dest_country) <> '' AND goods_issue IS NOT NULL
      GROUP BY ALL HAVING sum(total) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY spend DESC, origin_zone, dest_country)::INTEGER AS spend_rank FROM g)
SELECT month, spend_rank, origin_zone, dest_country, spend FROM r WHERE spend_rank <= 20
"""


def load_charge_totals(charges: DataFrame) -> DataFrame:
    """Per load: the sum of total over its distinct charge lines (NULL if all NULL)."""
    lines = distinct_charges(charges, ["shipment_id", "total"])
    return lines.groupBy(load_key("shipment_id").alias("load_id")).agg(F.sum("total").alias("charged"))


def cost_per_mile_by_lane(charges: DataFrame, events: DataFrame) -> DataFrame:
    """Charged cost per mile per origin, ship-to and month.

    Both sides are reduced to one row per load before they are joined, so the
    join is between two load-keyed aggregates.
    """
    cost = load_charge_totals(charges)
    ev = events.groupBy(load_key("shipment_id").alias("load_id")).agg(
        F.max("distance").alias("miles"),
        F.max(F.trim("ship_point")).alias("ship_point"), F.max(F.trim("ship_to")).alias("ship_to"),
        month_start(F.min("event_at")).alias("month"),
    )
    both = ev.join(cost, "load_id").where(F.col("charged").isNotNull() & (F.col("miles") > 0))
    out = both.groupBy("ship_point", "ship_to", "month").agg(
        F.count(F.lit(1)).alias("loads"), F.sum("charged").cast("decimal(38,2)").alias("cost"),
        F.sum("miles").alias("miles"),
    )
    return out.withColumn("cost_per_mile", F.col("cost").cast("double") / F.col("miles"))


COST_PER_MILE_BY_LANE_SQL = """
WITH c AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, sum(total) AS charged
           FROM (SELECT DISTINCT * FROM charges) GROUP BY 1),
e AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS load_id, max(distance) AS miles,
             max(trim(ship_point)) AS ship_point, max(trim(ship_to)) AS ship_to,
             CAST(date_trunc('month', min(event_at)) AS DATE) AS month FROM shipment_events GROUP BY 1),
b AS (SELECT * FROM e JOIN c USING (load_id) WHERE charged IS NOT NULL AND miles > 0)
SELECT ship_point, ship_to, month, count(*) AS loads, CAST(sum(charged) AS DECIMAL(38,2)) AS cost,
       sum(miles) AS miles, CAST(sum(charged) AS DOUBLE) / sum(miles) AS cost_per_mile
FROM b GROUP BY ALL
"""


def charge_vs_tender_cost_variance(tenders: DataFrame, charges: DataFrame) -> DataFrame:
    """Charged cost against the accepted tender cost per accepted load."""
    acc = accepted_last_rows(distinct_tenders(tenders)).groupBy("load_id").agg(F.sum("total").alias("tendered"))
    both = acc.join(load_charge_totals(charges), "load_id").where(
        F.col("tendered").isNotNull() & F.col("charged").isNotNull()
    )
    variance = F.col("charged") - F.col("tendered")
    return both.select(
        "load_id", "tendered", "charged", variance.alias("variance"),
        F.when(F.col("tendered") != 0, (F.lit(100) * variance).cast("double") / F.col("tendered").cast("double")).alias("variance_pct"),
    )


def loads_missing_charges(tenders: DataFrame, charges: DataFrame, as_of: date, min_age_days: int = 30) -> DataFrame:
    """Accepted loads shipped at least ``min_age_days`` before ``as_of`` with no charge line."""
    acc = accepted_last_rows(distinct_tenders(tenders)).groupBy("load_id").agg(
        F.max(F.trim("carrier_id")).alias("carrier_id"), F.max("goods_issue").alias("goods_issue")
    ).where(F.col("goods_issue") <= F.date_sub(F.lit(str(as_of)).cast("date"), min_age_days))
    charged = charges.select(load_key("shipment_id").alias("load_id"))
    return acc.join(charged, "load_id", "left_anti").select("load_id", "carrier_id", "goods_issue")


CHARGE_VS_TENDER_COST_VARIANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM tenders),
k AS (SELECT regexp_replace(trim(load_id), '^0+', '') AS lk, * FROM t),
m AS (SELECT lk, max(event_at) AS t1 FROM k GROUP BY lk),
l AS (SELECT k.* FROM k JOIN m ON k.lk = m.lk AND k.event_at = m.t1),
a AS (SELECT lk, sum(total) AS tendered FROM l GROUP BY lk
      HAVING bool_and(coalesce(upper(trim(event_type)) = 'TENDACC', false))),
c AS (SELECT regexp_replace(trim(shipment_id), '^0+', '') AS lk, sum(total) AS charged
      FROM (SELECT DISTINCT * FROM charges) GROUP BY 1)
SELECT a.lk AS load_id, tendered, charged, charged - tendered AS variance,
       CASE WHEN tendered <> 0 THEN CAST(100 * (charged - tendered) AS DOUBLE) / CAST(tendered AS DOUBLE) END AS variance_pct
FROM a JOIN c ON a.lk = c.lk WHERE tendered IS NOT NULL AND charged IS NOT NULL
"""

LOADS_MISSING_CHARGES_SQL = """
WITH t AS (SELECT DISTINCT * FROM tenders),
k AS (SELECT regexp_replace(trim(load_id), '^0+', '') AS lk, * FROM t),
m AS (SELECT lk, max(event_at) AS t1 FROM k GROUP BY lk),
l AS (SELECT k.* FROM k JOIN m ON k.lk = m.lk AND k.event_at = m.t1),
a AS (SELECT lk, max(trim(carrier_id)) AS carrier_id, max(goods_issue) AS goods_issue FROM l GROUP BY lk
      HAVING bool_and(coalesce(upper(trim(event_type)) = 'TENDACC', false)))
SELECT lk AS load_id, carrier_id, goods_issue FROM a
WHERE goods_issue <= DATE '2024-12-31' - INTERVAL 30 DAY
  AND lk NOT IN (SELECT regexp_replace(trim(shipment_id), '^0+', '') FROM charges WHERE shipment_id IS NOT NULL)
"""
