"""Weekly scorecards on small made-up tables."""

from __future__ import annotations

import datetime as dt

from lanewise.plans import marts
from lanewise.sources.schemas import schema_of

WEEK = dt.date(2024, 1, 2)


def frames(spark):
    schema = schema_of("tender_summary")

    def row(site, accepted):
        known = {"week_start": WEEK, "origin_id": "O1", "origin_site": site, "dest_site": "D", "carrier_id": "C", "service": "S",
                 "accepted": accepted, "rejected": 1, "total": accepted + 1}
        return tuple(known.get(name) for name in schema.names)

    summary = spark.createDataFrame([row("S1", 2), row("S2", 3), row("S1", 2)], schema)  # the last one repeats the first
    keys = "week_start date, origin_id string, ship_point string, ship_to string, carrier_id string"
    delivery = spark.createDataFrame([(WEEK, "O1", "S1", "D", "C", "S", 7)], f"{keys}, service string, shipped_loads long")
    loading = spark.createDataFrame([], f"{keys}, service string, loading_on_time long")
    fill = spark.createDataFrame([], f"{keys}, fill_opportunity_amt double")
    return summary, delivery, loading, fill


def test_a_delivery_from_an_origin_with_two_sites_appears_once(spark):
    rows = marts.scorecard_by_delivery(*frames(spark), None).collect()
    assert [(r.accepted, r.rejected, r.tendered, r.shipped_loads, r.match) for r in rows] == [(5, 2, 7, 7, "origin")]


def test_repeated_summary_rows_count_once(spark):
    rows = marts.scorecard_by_tender(*frames(spark)).collect()
    assert sorted((r.ship_point, r.accepted, r.shipped_loads) for r in rows) == [("S1", 2, 7), ("S2", 3, None)]
