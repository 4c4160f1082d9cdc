"""Checks and analyses of freight charges, booked costs, tenders and customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import month_start
from lanewise.functions.text import load_key, upper_trimmed


def filled(name: str) -> Column:
    """Trimmed text, with blank as NULL."""
    return F.nullif(F.trim(name), F.lit(""))


def suspected_double_billing(charges: DataFrame) -> DataFrame:
    """Charges that agree in load, delivery, carrier, code and amount under different charge ids.

    Re-sent lines share their charge id, so distinct ids tell them apart.
    """
    alike = charges.where("total > 0").groupBy(
        load_key("shipment_id").alias("load_id"), F.trim("delivery_id").alias("delivery_id"),
        F.trim("carrier_id").alias("carrier_id"), upper_trimmed("charge_code").alias("charge_code"), "total",
    ).agg(F.count_distinct(F.trim("charge_id")).alias("charge_ids"), F.min(F.trim("charge_id")).alias("first_charge_id"))
    return alike.where("charge_ids > 1").withColumn(
        "suspected", (F.col("total") * (F.col("charge_ids") - 1)).cast("decimal(38,2)"))


SUSPECTED_DOUBLE_BILLING_SQL = """
SELECT ltrim(trim(shipment_id), '0') load_id, trim(delivery_id) delivery_id, trim(carrier_id) carrier_id,
       upper(trim(charge_code)) charge_code, total, count(DISTINCT trim(charge_id)) charge_ids,
       min(trim(charge_id)) first_charge_id, total * (count(DISTINCT trim(charge_id)) - 1) suspected
FROM charges WHERE total > 0 GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT trim(charge_id)) > 1
"""


def business_unit_cost_check(unit_costs: DataFrame, charges: DataFrame) -> DataFrame:
    """Per load, the cost booked to business units against the charged total; repeated rows count once."""
    booked = unit_costs.distinct().groupBy(load_key("load_id").alias("load_id")).agg(
        F.count_distinct(upper_trimmed("business_unit")).alias("business_units"),
        F.sum("total_cost").cast("decimal(28,2)").alias("booked"), F.lit(True).alias("_booked"))
    charged = charges.distinct().groupBy(load_key("shipment_id").alias("load_id")).agg(
        F.sum("total").cast("decimal(28,2)").alias("charged"), F.lit(True).alias("_charged"))
    difference = (F.col("booked") - F.col("charged")).cast("decimal(29,2)")
    return booked.join(charged, "load_id", "full").select(
        "load_id", F.coalesce("business_units", F.lit(0)).cast("bigint").alias("business_units"), "booked", "charged",
        difference.alias("difference"),
        F.when(F.col("_booked").isNull(), "not booked").when(F.col("_charged").isNull(), "not charged")
        .when(difference == 0, "equal").otherwise("different").alias("status"))


BUSINESS_UNIT_COST_CHECK_SQL = """
WITH b AS (SELECT ltrim(trim(load_id), '0') load_id, count(DISTINCT upper(trim(business_unit))) n, sum(total_cost) booked
           FROM (SELECT DISTINCT * FROM unit_costs) GROUP BY 1),
     c AS (SELECT ltrim(trim(shipment_id), '0') load_id, sum(total) charged FROM (SELECT DISTINCT * FROM charges) GROUP BY 1)
SELECT coalesce(b.load_id, c.load_id) load_id, coalesce(n, 0) business_units, booked, charged, booked - charged difference,
       CASE WHEN b.load_id IS NULL THEN 'not booked' WHEN c.load_id IS NULL THEN 'not charged'
            WHEN booked = charged THEN 'equal' ELSE 'different' END status
FROM b FULL JOIN c ON b.load_id = c.load_id
"""


def tender_depth_by_lane(tenders: DataFrame) -> DataFrame:
    """Offers that the loads of each lane and month need until a carrier accepts.

    A load is accepted if its latest events are all acceptances.
    """
    rows = tenders.distinct().select(
        load_key("load_id").alias("load_id"), upper_trimmed("event_type").alias("event"), "event_at",
        F.trim("origin_site").alias("origin_site"), F.trim("ship_to").alias("ship_to"))
    other = F.coalesce(F.col("event") != "TENDACC", F.lit(True))
    loads = rows.groupBy("load_id").agg(
        F.count(F.when(F.col("event") == "TENDSENT", 1)).alias("offers"),
        # The greatest (time, is another event) is another event if any at the latest time is.
        (~F.max(F.struct("event_at", other.alias("other")))["other"]).alias("accepted"),
        F.max("origin_site").alias("origin_site"), F.max("ship_to").alias("ship_to"), month_start(F.min("event_at")).alias("month"))
    offers = F.when(F.col("accepted"), F.col("offers"))
    return loads.groupBy("origin_site", "ship_to", "month").agg(
        F.count("*").alias("loads"), F.count(offers).alias("accepted_loads"), F.count_if(offers == 1).alias("first_offer_loads"),
        F.try_divide(F.lit(100.0) * F.count_if(offers == 1), F.count(offers)).alias("first_offer_pct"),
        F.avg(offers).alias("avg_offers"), F.max(offers).alias("max_offers"))


TENDER_DEPTH_BY_LANE_SQL = """
WITH t AS (SELECT DISTINCT * FROM tenders),
     r AS (SELECT ltrim(trim(load_id), '0') load_id, upper(trim(event_type)) event, event_at, trim(origin_site) origin_site,
                  trim(ship_to) ship_to, max(event_at) OVER (PARTITION BY ltrim(trim(load_id), '0')) latest FROM t),
     l AS (SELECT load_id, count(*) FILTER (event = 'TENDSENT') offers, bool_and(event = 'TENDACC') FILTER (event_at = latest) accepted,
                  max(origin_site) origin_site, max(ship_to) ship_to, CAST(date_trunc('month', min(event_at)) AS date) AS month FROM r GROUP BY 1)
SELECT origin_site, ship_to, month, count(*) loads, count(*) FILTER (accepted) accepted_loads,
       count(*) FILTER (accepted AND offers = 1) first_offer_loads,
       100.0 * count(*) FILTER (accepted AND offers = 1) / nullif(count(*) FILTER (accepted), 0) first_offer_pct,
       avg(offers) FILTER (accepted) avg_offers, max(offers) FILTER (accepted) max_offers
FROM l GROUP BY 1, 2, 3
"""


def customer_channel(events: DataFrame, rules: DataFrame, locations: DataFrame) -> DataFrame:
    """Reporting customer and channel of every ship-to, by ordered rules and then by the location dimension.

    Each comes from the first matching rule that decides it.  The rules are a
    short list that doesn't grow, as are the locations.
    """
    places = events.groupBy(F.trim("ship_to").alias("ship_to")).agg(
        F.max(filled("ship_to_name")).alias("ship_to_name"), F.max(F.upper(filled("dest_country"))).alias("country")
    ).withColumn("freight_class", F.when(F.col("ship_to").rlike("^[0-9]"), "customer").otherwise("interplant"))
    rule = rules.select("rule_no", *(filled(c).alias(f"r_{c}") for c in ("country", "freight_class", "name_contains", "customer", "channel")))

    def holds(condition: str, test: Column) -> Column:
        return F.col(condition).isNull() | F.coalesce(test, F.lit(False))

    matching = (holds("r_country", F.lower("r_country") == F.lower("country"))
                & holds("r_freight_class", F.lower("r_freight_class") == F.lower("freight_class"))
                & holds("r_name_contains", F.contains(F.lower("ship_to_name"), F.lower("r_name_contains"))))
    first = lambda c: F.min(F.when(F.col(f"r_{c}").isNotNull(), F.struct("rule_no", f"r_{c}")))[f"r_{c}"].alias(f"_{c}")
    decided = places.join(F.broadcast(rule), matching, "left").groupBy(*places.columns).agg(first("customer"), first("channel"))
    current = locations.where(upper_trimmed("is_current") == "Y").groupBy(F.trim("location_id").alias("ship_to")).agg(
        F.max(F.struct("version", filled("name").alias("name"), filled("channel_name").alias("channel_name"))).alias("place"))
    return decided.join(current, "ship_to", "left").select(
        *places.columns, F.coalesce("_customer", "place.name", "ship_to_name").alias("customer"),
        F.coalesce("_channel", "place.channel_name").alias("channel"))


CUSTOMER_CHANNEL_SQL = """
WITH p AS (SELECT trim(ship_to) ship_to, max(nullif(trim(ship_to_name), '')) ship_to_name, max(upper(nullif(trim(dest_country), ''))) country,
                  CASE WHEN regexp_matches(trim(ship_to), '^[0-9]') THEN 'customer' ELSE 'interplant' END freight_class
           FROM shipment_events GROUP BY 1, 4),
     r AS (SELECT rule_no, lower(nullif(trim(country), '')) country, lower(nullif(trim(freight_class), '')) freight_class,
                  lower(nullif(trim(name_contains), '')) part, nullif(trim(customer), '') customer, nullif(trim(channel), '') channel FROM customer_rules),
     m AS (SELECT p.ship_to, arg_min(r.customer, rule_no) FILTER (r.customer IS NOT NULL) customer,
                  arg_min(r.channel, rule_no) FILTER (r.channel IS NOT NULL) channel
           FROM p JOIN r ON (r.country IS NULL OR r.country = lower(p.country)) AND (r.freight_class IS NULL OR r.freight_class = p.freight_class)
                        AND (part IS NULL OR contains(lower(p.ship_to_name), part)) GROUP BY 1),
     l AS (SELECT trim(location_id) ship_to, nullif(trim(name), '') name, nullif(trim(channel_name), '') channel_name FROM locations
           WHERE upper(trim(is_current)) = 'Y' QUALIFY row_number() OVER (PARTITION BY trim(location_id) ORDER BY version DESC) = 1)
SELECT p.ship_to, p.ship_to_name, p.country, p.freight_class, coalesce(m.customer, l.name, p.ship_to_name) customer,
       coalesce(m.channel, l.channel_name) channel
FROM p LEFT JOIN m USING (ship_to) LEFT JOIN l USING (ship_to)
"""
