"""Carrier tendering reports: lane detail of the newest weeks, shipment detail,
and weekly acceptance from raw tender events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import iso_week_label, week_start
from lanewise.functions.text import upper_trimmed
from lanewise.operators.joins import broadcast_if_small
from lanewise.operators.windows import last_n_periods
from lanewise.sources.tables import current_rows

# Number of newest weeks the carrier lane report covers.
PERIOD_WEEKS = 13

SUMMARY_MONEY = ["total_cost", "linehaul", "auction_premium", "carrier_mix", "unsourced", "fuel", "accessorial"]


def period_weeks(summary: DataFrame, n: int = PERIOD_WEEKS) -> DataFrame:
    """The ``n`` newest week starts present in the tender summary (missing weeks
    do not count)."""
    return last_n_periods(summary, "week_start", n)


def carrier_lane_mart(summary: DataFrame, n: int = PERIOD_WEEKS) -> DataFrame:
    """Distinct tender-summary rows of the newest weeks, without cost columns and
    carrier or service ids, labelled with the ISO week."""
    weeks = period_weeks(summary, n)
    kept = summary.join(F.broadcast(weeks), "week_start", "left_semi").drop("carrier_id", "service", *SUMMARY_MONEY)
    cols = [c for c in kept.columns if c != "week_start"]
    return kept.select("week_start", iso_week_label("week_start").alias("week_label"), *cols).distinct()


def carrier_shipment_mart(tenders: DataFrame, summary: DataFrame, locations: DataFrame,
                          n: int = PERIOD_WEEKS) -> DataFrame:
    """Distinct tender events whose goods-issue date lies in one of the period's
    weeks, with the state of the final stop's postal code.

    The period is expanded to its 7·n days and matched by equality, a broadcast
    semi join of at most 7·n rows.  States come from current locations reduced
    to one row per postal code and are broadcast after a size check, so a
    postal code shared by many tenders does not skew the join.
    """
    weeks = period_weeks(summary, n)
    days = weeks.select(F.explode(F.sequence("week_start", F.date_add("week_start", 6))).alias("goods_issue")).distinct()
    kept = tenders.join(F.broadcast(days), "goods_issue", "left_semi")
    states = current_rows(locations).groupBy(F.trim("postal").alias("final_stop_postal")).agg(
        F.min(F.trim("state")).alias("dest_state")
    )
    rows = kept.select(
        F.trim("load_id").alias("load_id"), upper_trimmed("event_type").alias("event_type"), "event_at", "goods_issue",
        F.trim("carrier_id").alias("carrier_id"), F.trim("service").alias("service"),
        F.trim("origin_site").alias("origin_site"), F.trim("ship_to").alias("ship_to"),
        F.trim("final_stop_postal").alias("final_stop_postal"), "total",
    )
    return rows.join(broadcast_if_small(states), "final_stop_postal", "left").select(
        "load_id", "event_type", "event_at", "goods_issue", "carrier_id", "service", "origin_site", "ship_to",
        "final_stop_postal", "total", "dest_state",
    ).distinct()


def tender_acceptance_by_carrier_week(tenders: DataFrame) -> DataFrame:
    """Offers, acceptances, rejections and cancellations per carrier and week.

    Grouping by carrier and week aggregates partially before the exchange, so a
    carrier with a large share of tenders does not overload one task.
    """
    t = tenders.distinct()
    et = upper_trimmed("event_type")
    out = t.groupBy(F.trim("carrier_id").alias("carrier_id"), week_start("event_at").alias("week")).agg(
        F.count(F.when(et == "TENDSENT", 1)).alias("offers"),
        F.count(F.when(et == "TENDACC", 1)).alias("accepted"),
        F.count(F.when(et == "TENDREJ", 1)).alias("rejected"),
        F.count(F.when(et == "TENDCNCL", 1)).alias("cancelled"),
    )
    decided = F.col("accepted") + F.col("rejected")
    return out.withColumn("acceptance_pct", F.when(decided > 0, F.lit(100.0) * F.col("accepted") / decided))


TENDER_ACCEPTANCE_BY_CARRIER_WEEK_SQL = """
WITH t AS (SELECT DISTINCT * FROM tenders),
g AS (SELECT trim(carrier_id) AS carrier_id, CAST(date_trunc('week', event_at) AS DATE) AS week,
             count(CASE WHEN upper(trim(event_type)) = 'TENDSENT' THEN 1 END) AS offers,
             count(CASE WHEN upper(trim(event_type)) = 'TENDACC' THEN 1 END) AS accepted,
             count(CASE WHEN upper(trim(event_type)) = 'TENDREJ' THEN 1 END) AS rejected,
             count(CASE WHEN upper(trim(event_type)) = 'TENDCNCL' THEN 1 END) AS cancelled
      FROM t GROUP BY ALL)
SELECT *, CASE WHEN accepted + rejected > 0 THEN 100.0 * accepted / (accepted + rejected) END::DOUBLE AS acceptance_pct FROM g
"""

CARRIER_LANE_MART_SQL = """
WITH w AS (SELECT DISTINCT week_start FROM tender_summary WHERE week_start IS NOT NULL ORDER BY week_start DESC LIMIT 13)
SELECT DISTINCT s.week_start, CAST(isoyear(s.week_start) AS VARCHAR) || lpad(CAST(week(s.week_start) AS VARCHAR), 2, '0') AS week_label,
       origin_id, origin_site, dest_site, carrier_name, customer, primary_carrier, accepted, rejected, total,
       mon_accepted, mon_total, tue_accepted, tue_total, wed_accepted, wed_total, thu_accepted, thu_total,
       fri_accepted, fri_total, sat_accepted, sat_total, sun_accepted, sun_total,
       weekly_award, accept_rate, reject_rate, expected_volume
FROM tender_summary s JOIN w ON s.week_start = w.week_start
"""

CARRIER_SHIPMENT_MART_SQL = """
WITH w AS (SELECT DISTINCT week_start FROM tender_summary WHERE week_start IS NOT NULL ORDER BY week_start DESC LIMIT 13),
st AS (SELECT trim(postal) AS postal, min(trim(state)) AS dest_state FROM locations
       WHERE upper(trim(is_current)) = 'Y' GROUP BY 1)
SELECT DISTINCT trim(t.load_id) AS load_id, upper(trim(event_type)) AS event_type, event_at, goods_issue,
       trim(carrier_id) AS carrier_id, trim(service) AS service, trim(origin_site) AS origin_site,
       trim(ship_to) AS ship_to, trim(final_stop_postal) AS final_stop_postal, total, st.dest_state
FROM tenders t LEFT JOIN st ON trim(t.final_stop_postal) = st.postal
WHERE EXISTS (SELECT 1 FROM w WHERE t.goods_issue >= w.week_start AND t.goods_issue < w.week_start + INTERVAL 7 DAY)
"""
