"""Contract coverage: tariffs against accepted tenders.

The tariff snapshot is chosen with a one-row aggregate joined back on equality
(a broadcast of one row), never a cross join.  Tariff and accepted-load sides
are both reduced to their lane keys before they meet.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.dates import week_start
from lanewise.functions.numbers import annualize
from lanewise.functions.text import load_key, strip_postal, upper_trimmed
from lanewise.plans.tenders import accepted_last_rows, distinct_tenders

# Age limit of accepted loads in contract coverage, in days.
TRAILING_DAYS = 378

LANE_KEYS = ["origin_zone", "origin_site", "dest_code", "carrier_id", "service"]


def postal_code(name: str) -> Column:
    """A postal code without spaces and hyphens; NULL if nothing is left."""
    return F.nullif(strip_postal(name), F.lit(""))


def _as_date(as_of: date | str):
    return F.lit(str(as_of)).cast("date")


def latest_snapshot(tariffs: DataFrame) -> DataFrame:
    """Rows of the greatest report date among values starting with '2' (text order)."""
    valid = tariffs.where(F.col("report_date").startswith("2"))
    snap = valid.agg(F.max("report_date").alias("_snap"))
    return valid.join(F.broadcast(snap), F.col("report_date") == F.col("_snap")).drop("_snap")


def active_rows(tariffs: DataFrame, as_of: date | str) -> DataFrame:
    """Active, unexpired rows of the latest snapshot, each once."""
    return latest_snapshot(tariffs).distinct().where(
        (upper_trimmed("status") == "ACTIVE")
        & (F.col("expires").isNull() | (F.col("expires") >= _as_date(as_of)))
    )


def active_tariffs(tariffs: DataFrame, as_of: date | str, with_postal: bool = False) -> DataFrame:
    """Active, unexpired lanes of the latest snapshot with summed awards.

    Tariffs that are not yet effective still count.  Per lane, carrier and
    service: awards are summed and text attributes take their greatest value;
    lanes without an allocation type or profile are dropped.  ``with_postal``
    adds the greatest destination postal code.
    """
    out = active_rows(tariffs, as_of).groupBy(*[F.trim(k).alias(k) for k in LANE_KEYS]).agg(
        F.max("report_date").alias("report_date"),
        F.max(F.trim("carrier_name")).alias("carrier_name"),
        F.max(F.trim("rate_code")).alias("rate_code"),
        F.max(F.trim("allocation_type")).alias("allocation_type"),
        F.max(F.trim("allocation_profile")).alias("allocation_profile"),
        F.sum("award").alias("award"),
        F.max(postal_code("dest_postal")).alias("dest_postal"),
    )
    out = out.where(
        F.col("allocation_type").isNotNull() & (F.col("allocation_type") != "")
        & F.col("allocation_profile").isNotNull() & (F.col("allocation_profile") != "")
    )
    columns = ["report_date", *LANE_KEYS, "carrier_name", "rate_code", "allocation_type", "allocation_profile", "award"]
    return out.select(*columns, *(["dest_postal"] if with_postal else []))


ACTIVE_TARIFFS_SQL = """
WITH v AS (SELECT * FROM tariffs WHERE report_date LIKE '2%'),
s AS (SELECT DISTINCT * FROM v WHERE report_date = (SELECT max(report_date) FROM v)),
a AS (SELECT * FROM s WHERE upper(trim(status)) = 'ACTIVE' AND (expires IS NULL OR expires >= DATE '2024-12-31')),
g AS (SELECT max(report_date) AS report_date, trim(origin_zone) AS origin_zone, trim(origin_site) AS origin_site,
             trim(dest_code) AS dest_code, trim(carrier_id) AS carrier_id, trim(service) AS service,
             max(trim(carrier_name)) AS carrier_name, max(trim(rate_code)) AS rate_code,
             max(trim(allocation_type)) AS allocation_type, max(trim(allocation_profile)) AS allocation_profile,
             sum(award) AS award
      FROM a GROUP BY trim(origin_zone), trim(origin_site), trim(dest_code), trim(carrier_id), trim(service))
SELECT * FROM g WHERE allocation_type <> '' AND allocation_profile <> ''
"""


def accepted_loads(tenders: DataFrame, as_of: date | str | None, days: int = TRAILING_DAYS, with_premium: bool = False) -> DataFrame:
    """Loads whose last tender event is an acceptance, shipped within ``days`` of ``as_of``, or at any time without it.

    One row per load, carrier and service among its last rows, with the
    contract destination: the ship-to for customers (digits), else the last
    four characters (the site number) for interplant loads.  ``with_premium``
    adds the auction premium paid and the greatest postal code.
    """
    extra = [F.sum("auction_premium").alias("auction_premium"), F.max(postal_code("postal")).alias("postal_code")] if with_premium else []
    last = accepted_last_rows(distinct_tenders(tenders))
    if as_of is not None:
        recent = last.groupBy("load_id").agg(F.max("goods_issue").alias("_gi")).where(F.col("_gi") >= F.date_sub(_as_date(as_of), days))
        last = last.join(recent, "load_id", "left_semi")
    ship_to = F.trim("ship_to")
    dest = F.when(ship_to.rlike("^[0-9]"), ship_to).otherwise(F.right(ship_to, F.lit(4)))
    return last.groupBy("load_id", F.trim("carrier_id").alias("carrier_id"), F.trim("service").alias("service")).agg(
        F.max(F.trim("origin_zone")).alias("origin_zone"),
        F.max(dest).alias("contract_dest"),
        F.max("goods_issue").alias("goods_issue"),
        F.sum("total").alias("total_cost"),
        F.sum("weekly_award").alias("weekly_award"),
        F.count(F.lit(1)).alias("tender_rows"), *extra,
    )


ACCEPTED_LOADS_SQL = """
WITH t AS (SELECT DISTINCT * FROM tenders),
k AS (SELECT *, regexp_replace(trim(load_id), '^0+', '') AS lk FROM t),
m AS (SELECT lk, max(event_at) AS te FROM k GROUP BY lk),
l AS (SELECT k.* FROM k JOIN m ON k.lk = m.lk AND k.event_at = m.te),
ok AS (SELECT lk FROM l GROUP BY lk
       HAVING bool_and(coalesce(upper(trim(event_type)) = 'TENDACC', false))
          AND max(goods_issue) >= DATE '2024-12-31' - INTERVAL 378 DAY)
SELECT l.lk AS load_id, trim(carrier_id) AS carrier_id, trim(service) AS service,
       max(trim(origin_zone)) AS origin_zone,
       max(CASE WHEN regexp_matches(trim(ship_to), '^[0-9]') THEN trim(ship_to) ELSE right(trim(ship_to), 4) END) AS contract_dest,
       max(goods_issue) AS goods_issue, sum(total) AS total_cost, sum(weekly_award) AS weekly_award,
       count(*) AS tender_rows
FROM l JOIN ok ON l.lk = ok.lk
GROUP BY l.lk, trim(carrier_id), trim(service)
"""


def award_gap(active: DataFrame) -> DataFrame:
    """Annualized award per active lane and carrier, the lane's distinct award
    total, and the gap between them.

    Equal annual awards on different rows of one lane count once in the lane
    total; that is the business definition (10, 10 and 5 weekly give 780).
    """
    return award_gap_rows(active).select(*LANE_KEYS, "annual_award", "lane_award", "award_gap")


def award_gap_rows(active: DataFrame) -> DataFrame:
    """The active-tariff rows with their annual award, lane award and gap added."""
    rows = active.withColumn("annual_award", annualize("award", "allocation_type"))
    lane = rows.groupBy("origin_site", "dest_code").agg(F.sum_distinct("annual_award").alias("lane_award"))
    out = rows.join(lane, ["origin_site", "dest_code"], "left")
    return out.withColumn("award_gap", F.col("annual_award") - F.col("lane_award"))


def award_by_postal_code(tariffs: DataFrame, tenders: DataFrame, as_of: date | str) -> DataFrame:
    """Contracted lanes with the loads they carried, one row each.

    ``postal_award`` sums the different annual awards of an origin zone and
    postal code; equal ones count once.  It is summed from one row per code and
    award and then joined back, so a postal code with many loads stays cheap.
    ``annual_premium`` is the load's auction premium over a year of such loads.
    """
    lanes = active_tariffs(tariffs, as_of, with_postal=True).withColumn("annual_award", annualize("award", "allocation_type"))
    loads = accepted_loads(tenders, as_of, with_premium=True).select(
        "load_id", F.col("origin_zone").alias("_zone"), F.col("contract_dest").alias("_dest"), F.col("carrier_id").alias("_carrier"),
        F.col("service").alias("_service"), "auction_premium", F.col("postal_code").alias("_postal"))
    carried = (F.col("origin_zone") == F.col("_zone")) & (F.col("dest_code") == F.col("_dest")) & (
        F.col("carrier_id") == F.col("_carrier")) & (F.col("service") == F.col("_service"))
    rows = lanes.join(loads, carried, "left").withColumn("postal_code", F.coalesce("_postal", "dest_postal"))
    awards = rows.where("postal_code IS NOT NULL").groupBy(F.col("origin_zone").alias("_z"), F.col("postal_code").alias("_p")).agg(
        F.sum_distinct("annual_award").alias("postal_award"))
    return rows.join(awards, (F.col("origin_zone") == F.col("_z")) & (F.col("postal_code") == F.col("_p")), "left").select(
        *LANE_KEYS, "load_id", "postal_code", "annual_award", "postal_award", "auction_premium",
        annualize("auction_premium", "allocation_type").cast("decimal(38,2)").alias("annual_premium"))


AWARD_BY_POSTAL_CODE_SQL = """
WITH v AS (SELECT DISTINCT * FROM tariffs WHERE report_date = (SELECT max(report_date) FROM tariffs WHERE report_date LIKE '2%')),
c AS (SELECT trim(origin_zone) origin_zone, trim(origin_site) origin_site, trim(dest_code) dest_code, trim(carrier_id) carrier_id,
             trim(service) service, upper(max(trim(allocation_type))) period, max(trim(allocation_profile)) profile, sum(award) award,
             max(nullif(translate(dest_postal, ' -', ''), '')) dest_postal
      FROM v WHERE upper(trim(status)) = 'ACTIVE' AND (expires IS NULL OR expires >= DATE '2024-12-31') GROUP BY 1, 2, 3, 4, 5),
lane AS (SELECT *, award * CASE period WHEN 'WEEKLY' THEN 52 WHEN 'DAILY' THEN 365 END annual_award FROM c WHERE period <> '' AND profile <> ''),
t AS (SELECT *, ltrim(trim(load_id), '0') k, max(event_at) OVER (PARTITION BY ltrim(trim(load_id), '0')) latest FROM (SELECT DISTINCT * FROM tenders)),
good AS (SELECT k FROM t WHERE event_at = latest GROUP BY k HAVING bool_and(coalesce(upper(trim(event_type)) = 'TENDACC', false))
         AND max(goods_issue) >= DATE '2024-12-31' - INTERVAL 378 DAY),
load AS (SELECT k load_id, trim(carrier_id) carrier_id, trim(service) service, max(trim(origin_zone)) origin_zone,
                max(CASE WHEN regexp_matches(trim(ship_to), '^[0-9]') THEN trim(ship_to) ELSE right(trim(ship_to), 4) END) dest_code,
                sum(auction_premium) auction_premium, max(nullif(translate(postal, ' -', ''), '')) postal
         FROM t SEMI JOIN good USING (k) WHERE event_at = latest GROUP BY 1, 2, 3),
r AS (SELECT lane.*, load_id, auction_premium, coalesce(postal, dest_postal) postal_code
      FROM lane LEFT JOIN load USING (origin_zone, dest_code, carrier_id, service)),
p AS (SELECT origin_zone, postal_code, sum(DISTINCT annual_award) postal_award FROM r GROUP BY 1, 2)
SELECT r.origin_zone, origin_site, dest_code, carrier_id, service, load_id, r.postal_code, annual_award, postal_award, auction_premium,
       auction_premium * CASE period WHEN 'WEEKLY' THEN 52 WHEN 'DAILY' THEN 365 END annual_premium
FROM r LEFT JOIN p ON r.origin_zone = p.origin_zone AND r.postal_code = p.postal_code
"""


def routing_guide_leakage(tariffs: DataFrame, tenders: DataFrame, as_of: date | str) -> DataFrame:
    """Per contracted lane and week: loads that went to other carriers while contracted ones had awarded volume left.

    What is left of the awards is their total less what each contracted carrier
    used of its own, so carriers without a load that week need no rows.
    """
    lane, own = ["origin_zone", "dest_code"], ["origin_zone", "dest_code", "carrier_id", "service"]
    loads_a_week = F.when(F.upper("allocation_type") == "WEEKLY", 1).when(F.upper("allocation_type") == "DAILY", 7).otherwise(0)
    volumes = active_tariffs(tariffs, as_of).groupBy(*own).agg(F.sum(F.coalesce("award", F.lit(0.0)) * loads_a_week).alias("volume"))
    lanes = volumes.groupBy(*lane).agg(F.sum("volume").alias("awarded"))
    carried = accepted_loads(tenders, as_of).withColumnRenamed("contract_dest", "dest_code").groupBy(
        *own, week_start("goods_issue").alias("week")).agg(F.count("*").alias("loads"), F.sum("total_cost").alias("cost"))
    contracted = F.col("volume").isNotNull()
    weeks = carried.join(volumes, own, "left").groupBy(*lane, "week").agg(
        F.sum(F.when(contracted, F.col("loads")).otherwise(0)).alias("contract_loads"),
        F.sum(F.when(contracted, 0).otherwise(F.col("loads"))).alias("other_loads"),
        F.sum(F.when(contracted, F.least("volume", F.col("loads").cast("double")))).alias("used"),
        F.sum(F.when(~contracted, F.col("cost"))).cast("decimal(38,2)").alias("other_cost"))
    unused = F.col("awarded") - F.coalesce("used", F.lit(0.0))
    return weeks.join(lanes, lane).select(
        *lane, "week", "awarded", "contract_loads", "other_loads", unused.alias("unused"),
        F.least(F.col("other_loads").cast("double"), unused).alias("leaked"), "other_cost")


ROUTING_GUIDE_LEAKAGE_SQL = f"""
WITH v AS (SELECT origin_zone, dest_code, carrier_id, service,
                  sum(coalesce(award, 0) * CASE upper(allocation_type) WHEN 'WEEKLY' THEN 1 WHEN 'DAILY' THEN 7 ELSE 0 END) volume
           FROM ({ACTIVE_TARIFFS_SQL}) GROUP BY ALL),
w AS (SELECT origin_zone, contract_dest dest_code, carrier_id, service, CAST(date_trunc('week', goods_issue) AS date) AS week,
             count(*) loads, sum(total_cost) cost FROM ({ACCEPTED_LOADS_SQL}) GROUP BY ALL),
k AS (SELECT DISTINCT origin_zone, dest_code, week FROM w),
u AS (SELECT k.*, sum(volume) awarded, sum(greatest(volume - coalesce(w.loads, 0), 0)) unused
      FROM k JOIN v USING (origin_zone, dest_code) LEFT JOIN w USING (origin_zone, dest_code, week, carrier_id, service) GROUP BY ALL),
o AS (SELECT origin_zone, dest_code, week, coalesce(sum(loads) FILTER (volume IS NOT NULL), 0) contract_loads,
             coalesce(sum(loads) FILTER (volume IS NULL), 0) other_loads, sum(cost) FILTER (volume IS NULL) other_cost
      FROM w LEFT JOIN v USING (origin_zone, dest_code, carrier_id, service) GROUP BY ALL)
SELECT origin_zone, dest_code, week, awarded, contract_loads, other_loads, unused, least(other_loads, unused) leaked, other_cost
FROM u JOIN o USING (origin_zone, dest_code, week)
"""


def uncontracted_loads(accepted: DataFrame, active: DataFrame) -> DataFrame:
    """Accepted loads on a lane, carrier and service with no active contract."""
    a = active.select(
        F.col("origin_zone").alias("_oz"), F.col("dest_code").alias("_dc"),
        F.col("carrier_id").alias("_c"), F.col("service").alias("_s"),
    )
    cond = [
        accepted["origin_zone"] == a["_oz"], accepted["contract_dest"] == a["_dc"],
        accepted["carrier_id"] == a["_c"], accepted["service"] == a["_s"],
    ]
    return accepted.join(a, cond, "left_anti")


def unused_contract_lanes(active: DataFrame, accepted: DataFrame) -> DataFrame:
    """Active contract lanes, carriers and services that carried no accepted load."""
    a = accepted.select(
        F.col("origin_zone").alias("_oz"), F.col("contract_dest").alias("_dc"),
        F.col("carrier_id").alias("_c"), F.col("service").alias("_s"),
    )
    cond = [
        active["origin_zone"] == a["_oz"], active["dest_code"] == a["_dc"],
        active["carrier_id"] == a["_c"], active["service"] == a["_s"],
    ]
    return active.join(a, cond, "left_anti").select(*LANE_KEYS, "award")


def tariff_snapshot_changes(tariffs: DataFrame) -> DataFrame:
    """Tariffs added, removed or repriced between the two newest snapshots.

    The two snapshot dates are the top two of the distinct report dates (a set
    bounded by the calendar, ranked after ``limit(2)``, so the ranking window
    sees two rows).  Each side is reduced to one row per tariff before a full
    outer join.  A NULL award or rate differs from any number and equals NULL.
    """
    valid = tariffs.where(F.col("report_date").startswith("2"))
    top2 = valid.select("report_date").distinct().orderBy(F.col("report_date").desc()).limit(2)
    sides = top2.withColumn(
        "_side", F.when(F.row_number().over(Window.orderBy(F.col("report_date").desc())) == 1, "new").otherwise("old")
    )
    per = valid.join(F.broadcast(sides), "report_date").groupBy("_side", F.trim("tariff_id").alias("tariff_id")).agg(
        F.max("award").alias("award"), F.max("per_mile").alias("per_mile"), F.lit(True).alias("_in")
    )
    new = per.where(F.col("_side") == "new").select(
        "tariff_id", F.col("award").alias("new_award"), F.col("per_mile").alias("new_per_mile"), F.col("_in").alias("_in_new"))
    old = per.where(F.col("_side") == "old").select(
        "tariff_id", F.col("award").alias("old_award"), F.col("per_mile").alias("old_per_mile"), F.col("_in").alias("_in_old"))
    both = new.join(old, "tariff_id", "full")
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    differ = ~F.col("old_award").eqNullSafe(F.col("new_award")) | ~F.col("old_per_mile").eqNullSafe(F.col("new_per_mile"))
    change = (
        F.when(in_new & ~in_old, F.lit("added"))
        .when(in_old & ~in_new, F.lit("removed"))
        .when(differ, F.lit("changed"))
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "tariff_id", "change", "old_award", "new_award", "old_per_mile", "new_per_mile"
    )


TARIFF_SNAPSHOT_CHANGES_SQL = """
WITH v AS (SELECT * FROM tariffs WHERE report_date LIKE '2%'),
d AS (SELECT report_date, row_number() OVER (ORDER BY report_date DESC) AS rn FROM (SELECT DISTINCT report_date FROM v)),
p AS (SELECT rn, trim(tariff_id) AS tariff_id, max(award) AS award, max(per_mile) AS per_mile
      FROM v JOIN d USING (report_date) WHERE rn <= 2 GROUP BY rn, trim(tariff_id)),
n AS (SELECT * FROM p WHERE rn = 1), o AS (SELECT * FROM p WHERE rn = 2),
j AS (SELECT coalesce(n.tariff_id, o.tariff_id) AS tariff_id, n.rn IS NOT NULL AS in_new, o.rn IS NOT NULL AS in_old,
             o.award AS old_award, n.award AS new_award, o.per_mile AS old_per_mile, n.per_mile AS new_per_mile
      FROM n FULL JOIN o ON n.tariff_id = o.tariff_id)
SELECT tariff_id,
       CASE WHEN in_new AND NOT in_old THEN 'added' WHEN in_old AND NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       old_award, new_award, old_per_mile, new_per_mile
FROM j
WHERE NOT (in_new AND in_old) OR old_award IS DISTINCT FROM new_award OR old_per_mile IS DISTINCT FROM new_per_mile
"""


def carrier_sourcing_flags(tenders: DataFrame, charges: DataFrame) -> DataFrame:
    """Per tendered load, carrier and service: primary (awarded) carrier and auction purchase.

    The carrier is primary when its greatest weekly award exceeds 0.01; the load
    is an auction when any of its charge lines says so.
    """
    t = tenders.groupBy(
        load_key("load_id").alias("load_id"), F.trim("carrier_id").alias("carrier_id"), F.trim("service").alias("service")
    ).agg(F.coalesce(F.max("weekly_award") > 0.01, F.lit(False)).alias("primary_carrier"))
    auctions = charges.groupBy(load_key("shipment_id").alias("load_id")).agg(
        F.bool_or(F.coalesce(upper_trimmed("auction") == "YES", F.lit(False))).alias("true_auction")
    )
    return t.join(auctions, "load_id", "left").select(
        "load_id", "carrier_id", "service", "primary_carrier", F.coalesce("true_auction", F.lit(False)).alias("true_auction")
    )


AWARD_GAP_SQL = """
WITH a AS (""" + ACTIVE_TARIFFS_SQL + """),
r AS (SELECT *, CASE WHEN upper(trim(allocation_type)) = 'WEEKLY' THEN award * 52
                     WHEN upper(trim(allocation_type)) = 'DAILY' THEN award * 365 END AS annual_award FROM a),
l AS (SELECT origin_site, dest_code, sum(DISTINCT annual_award) AS lane_award FROM r GROUP BY ALL)
SELECT origin_zone, r.origin_site, r.dest_code, carrier_id, service, annual_award, lane_award,
       annual_award - lane_award AS award_gap
FROM r LEFT JOIN l ON r.origin_site = l.origin_site AND r.dest_code = l.dest_code
"""

UNCONTRACTED_LOADS_SQL = """
WITH acc AS (""" + ACCEPTED_LOADS_SQL + """), act AS (""" + ACTIVE_TARIFFS_SQL + """)
SELECT * FROM acc WHERE NOT EXISTS (
  SELECT 1 FROM act WHERE act.origin_zone = acc.origin_zone AND act.dest_code = acc.contract_dest
    AND act.carrier_id = acc.carrier_id AND act.service = acc.service)
"""

UNUSED_CONTRACT_LANES_SQL = """
WITH acc AS (""" + ACCEPTED_LOADS_SQL + """), act AS (""" + ACTIVE_TARIFFS_SQL + """)
SELECT origin_zone, origin_site, dest_code, carrier_id, service, award FROM act WHERE NOT EXISTS (
  SELECT 1 FROM acc WHERE act.origin_zone = acc.origin_zone AND act.dest_code = acc.contract_dest
    AND act.carrier_id = acc.carrier_id AND act.service = acc.service)
"""

CARRIER_SOURCING_FLAGS_SQL = """
WITH t AS (SELECT regexp_replace(trim(load_id), '^0+', '') AS load_id, trim(carrier_id) AS carrier_id,
                  trim(service) AS service, coalesce(max(weekly_award) > 0.01, false) AS primary_carrier
           FROM tenders GROUP BY ALL),
c AS (SELECT DISTINCT regexp_replace(trim(shipment_id), '^0+', '') AS load_id FROM charges
      WHERE upper(trim(auction)) = 'YES')
SELECT t.*, c.load_id IS NOT NULL AS true_auction FROM t LEFT JOIN c ON t.load_id = c.load_id
"""
