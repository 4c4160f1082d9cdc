"""Invoiced freight against what was tendered and contracted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.text import load_key, upper_trimmed
from lanewise.plans.contracts import accepted_loads
from lanewise.plans.tenders import accepted_last_rows, distinct_tenders


def month_end_accruals(tenders: DataFrame, charges: DataFrame, as_of: date | str) -> DataFrame:
    """Freight cost to accrue at each month's end, up to the month of ``as_of``, and what the invoices said later.

    A load is open from the end of the month in which it shipped until its
    first charge line arrives; it is accrued at the cost of its accepted tender.
    """
    loads = accepted_last_rows(distinct_tenders(tenders)).groupBy("load_id").agg(
        F.sum("total").alias("tendered"), F.max(F.trim("carrier_id")).alias("carrier_id"), F.max("goods_issue").alias("shipped"))
    bills = charges.distinct().groupBy(load_key("shipment_id").alias("load_id")).agg(
        F.min(F.to_date("loaded_at")).alias("first_billed"), F.sum("total").alias("invoiced"), F.lit(True).alias("billed"))
    month = lambda day: F.trunc(day, "MM")
    until = F.least(month(F.lit(str(as_of)).cast("date")), F.add_months(month(F.col("first_billed")), -1))
    open_loads = loads.join(bills, "load_id", "left").withColumn("until", until).where(F.col("until") >= month(F.col("shipped"))).withColumn(
        "month", F.explode(F.sequence(month(F.col("shipped")), F.col("until"), F.expr("INTERVAL 1 MONTH"))))
    money = lambda column, name: F.sum(column).cast("decimal(38,2)").alias(name)
    return open_loads.groupBy(F.last_day("month").alias("month_end"), "carrier_id").agg(
        F.count("*").alias("open_loads"), money("tendered", "accrued"), F.count("billed").alias("invoiced_loads"), money("invoiced", "invoiced"),
        money(F.when(F.col("billed"), F.col("invoiced") - F.col("tendered")), "true_up"))


MONTH_END_ACCRUALS_SQL = """
WITH t AS (SELECT *, ltrim(trim(load_id), '0') k, max(event_at) OVER (PARTITION BY ltrim(trim(load_id), '0')) latest FROM (SELECT DISTINCT * FROM tenders)),
l AS (SELECT k, sum(total) tendered, max(trim(carrier_id)) carrier_id, max(goods_issue) shipped FROM t WHERE event_at = latest GROUP BY k
      HAVING bool_and(coalesce(upper(trim(event_type)) = 'TENDACC', false)) AND max(goods_issue) IS NOT NULL),
c AS (SELECT ltrim(trim(shipment_id), '0') k, total, loaded_at FROM (SELECT DISTINCT * FROM charges)),
m AS (SELECT CAST(last_day(CAST(x AS date)) AS date) month_end FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) g(x)),
o AS (SELECT month_end, l.*, (SELECT sum(total) FROM c WHERE c.k = l.k) invoiced, EXISTS (SELECT 1 FROM c WHERE c.k = l.k) billed
      FROM m JOIN l ON shipped <= month_end WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.k = l.k AND loaded_at < month_end + INTERVAL 1 DAY))
SELECT month_end, carrier_id, count(*) open_loads, sum(tendered) accrued, count(*) FILTER (billed) invoiced_loads, sum(invoiced) invoiced,
       sum(invoiced - tendered) FILTER (billed) true_up FROM o GROUP BY 1, 2
"""


def snapshot_of_day(days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each ``day``, the newest report_date up to it, else the earliest one.

    Both frames have a row per date at most, so one ordered pass over them stays small.
    """
    dates = days.select("day", F.lit(None).cast("string").alias("report_date")).union(
        snapshots.select(F.try_to_date("report_date").alias("day"), "report_date").where("day IS NOT NULL"))
    so_far = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    newest = F.coalesce(F.max("report_date").over(so_far), F.min("report_date").over(every))
    return dates.withColumn("snapshot", newest).where("report_date IS NULL").select("day", "snapshot")


def contract_rate_audit(tenders: DataFrame, tariffs: DataFrame, charges: DataFrame) -> DataFrame:
    """Linehaul billed for each accepted load against the cheapest contract rate in force on its shipping day.

    Rates come from the tariff snapshot that was current on that day.  A rate
    is its base and a price per mile, but its minimum at least.
    """
    loads = accepted_loads(tenders, None).where("goods_issue IS NOT NULL").select(
        "load_id", "carrier_id", "service", "goods_issue", "origin_zone", F.col("contract_dest").alias("dest_code"))
    linehaul = charges.distinct().where(upper_trimmed("charge_code") == "LHL").groupBy(
        load_key("shipment_id").alias("load_id"), F.trim("carrier_id").alias("carrier_id")).agg(
        F.sum("total").cast("decimal(38,2)").alias("billed"), F.max("distance").alias("miles"))
    billed = loads.join(linehaul, ["load_id", "carrier_id"])
    dated = tariffs.where(F.col("report_date").startswith("2"))
    days = snapshot_of_day(billed.select(F.col("goods_issue").alias("day")).distinct(), dated.select("report_date").distinct())
    keys = ["origin_zone", "dest_code", "carrier_id", "service"]
    rates = dated.where(upper_trimmed("status") == "ACTIVE").select(
        F.col("report_date").alias("snapshot"), *(F.trim(key).alias(key) for key in keys), F.trim("tariff_id").alias("tariff_id"),
        "effective", "expires", "base", "per_mile", "minimum")
    in_force = (F.col("effective") <= F.col("goods_issue")) & (F.col("expires").isNull() | (F.col("expires") >= F.col("goods_issue")))
    amount = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    price = F.when(F.col("miles").isNotNull(), F.greatest(amount("base") + amount("per_mile") * F.col("miles"), amount("minimum")))
    own = ["load_id", "carrier_id", "service"]
    found = billed.withColumnRenamed("goods_issue", "day").join(days, "day").withColumnRenamed("day", "goods_issue").join(
        rates, ["snapshot", *keys]).where(in_force).groupBy(*own).agg(F.count_distinct("tariff_id").alias("tariffs"), F.min(price).alias("expected"))
    return billed.join(found, own, "left").select(
        *own, "goods_issue", "billed", "miles", F.coalesce("tariffs", F.lit(0)).cast("bigint").alias("tariffs"), "expected",
        (F.col("billed").cast("double") - F.col("expected")).alias("overcharge"))


CONTRACT_RATE_AUDIT_SQL = """
WITH t AS (SELECT *, ltrim(trim(load_id), '0') k, max(event_at) OVER (PARTITION BY ltrim(trim(load_id), '0')) latest FROM (SELECT DISTINCT * FROM tenders)),
good AS (SELECT k FROM t WHERE event_at = latest GROUP BY k HAVING bool_and(coalesce(upper(trim(event_type)) = 'TENDACC', false))),
l AS (SELECT k load_id, trim(carrier_id) carrier_id, trim(service) service, max(goods_issue) goods_issue, max(trim(origin_zone)) origin_zone,
             max(CASE WHEN regexp_matches(trim(ship_to), '^[0-9]') THEN trim(ship_to) ELSE right(trim(ship_to), 4) END) dest_code
      FROM t SEMI JOIN good USING (k) WHERE event_at = latest GROUP BY 1, 2, 3 HAVING max(goods_issue) IS NOT NULL),
b AS (SELECT ltrim(trim(shipment_id), '0') load_id, trim(carrier_id) carrier_id, sum(total) billed, max(distance) miles
      FROM (SELECT DISTINCT * FROM charges) WHERE upper(trim(charge_code)) = 'LHL' GROUP BY 1, 2),
s AS (SELECT DISTINCT report_date FROM tariffs WHERE report_date LIKE '2%'),
r AS (SELECT l.*, billed, miles, coalesce((SELECT max(report_date) FROM s WHERE report_date <= CAST(goods_issue AS varchar)), (SELECT min(report_date) FROM s)) snapshot
      FROM l JOIN b USING (load_id, carrier_id)),
p AS (SELECT r.load_id, r.carrier_id, r.service, count(DISTINCT trim(tariff_id)) tariffs,
             min(CASE WHEN miles IS NOT NULL THEN greatest(coalesce(CAST(base AS double), 0) + coalesce(CAST(per_mile AS double), 0) * miles,
                                                           coalesce(CAST(minimum AS double), 0)) END) expected
      FROM r JOIN tariffs f ON f.report_date = snapshot AND trim(f.origin_zone) = r.origin_zone AND trim(f.dest_code) = r.dest_code
           AND trim(f.carrier_id) = r.carrier_id AND trim(f.service) = r.service AND upper(trim(f.status)) = 'ACTIVE'
           AND f.effective <= goods_issue AND (f.expires IS NULL OR f.expires >= goods_issue) GROUP BY 1, 2, 3)
SELECT r.load_id, r.carrier_id, r.service, goods_issue, billed, miles, coalesce(tariffs, 0) tariffs, expected, CAST(billed AS double) - expected overcharge
FROM r LEFT JOIN p ON r.load_id = p.load_id AND r.carrier_id = p.carrier_id AND r.service = p.service
"""
