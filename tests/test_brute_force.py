"""Reports without exact SQL, checked against brute-force Python over small
inputs built here, or against exact counts within the stated error."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from lanewise import jobs
from lanewise.plans import backhaul, loads
from lanewise.sources.tables import read_table


def brute_chains(edges):
    parent = {}
    for p, c in edges:
        if p != c:
            parent[c] = min(parent.get(c, p), p)
    out = {}
    for c in parent:
        seen, node, depth = {c}, c, 0
        while node in parent:
            node = parent[node]
            depth += 1
            if node in seen:
                node, depth = None, None
                break
            seen.add(node)
        out[c] = (node, depth)
    return out


def test_consolidation_chains_small_graph(spark):
    edges = [("A", "B"), ("B", "C"), ("C", "D"), ("X", "D"), ("E", "F"), ("F", "E"), ("G", "E"), ("H", "H"),
             ("K", "L"), ("L", "M"), ("M", "N"), ("N", "O"), ("O", "P"), ("P", "Q")]
    df = spark.createDataFrame([(p, c) for p, c in edges] + [("Z", " ")], "shipment_id string, child_shipment_id string")
    got = {r["load_id"]: (r["root_load_id"], r["depth"]) for r in loads.consolidation_chains(df).collect()}
    assert got == brute_chains(edges)


def test_consolidation_chains_real_data(spark, data_root):
    root = f"{data_root}/odd"
    ev = read_table(spark, root, "shipment_events")
    def norm(s):
        return None if s is None else s.strip().lstrip("0")

    edges = [(norm(r[0]), norm(r[1])) for r in ev.select("shipment_id", "child_shipment_id").collect()
             if r[1] is not None and r[1].strip() != ""]
    got = {r["load_id"]: (r["root_load_id"], r["depth"]) for r in jobs.consolidation_chains(spark, root).collect()}
    assert got == brute_chains(edges)


def test_approx_distinct_loads_within_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    approx = jobs.carrier_weekly_distinct_loads_approx(spark, root)
    ev = read_table(spark, root, "shipment_events")
    exact = ev.groupBy(F.trim("carrier_id").alias("carrier_id"),
                       F.to_date(F.date_trunc("week", "event_at")).alias("week")).agg(
        F.count_distinct(F.regexp_replace(F.trim("shipment_id"), "^0+", "")).alias("n"))
    rows = approx.join(exact, ["carrier_id", "week"]).collect()
    assert len(rows) == exact.count() == approx.count()
    errs = [abs(r["approx_loads"] - r["n"]) / r["n"] for r in rows]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_transit_quantiles_rank_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    q = {(r["ship_point"], r["ship_to"]): r for r in jobs.lane_transit_quantiles(spark, root).collect()}
    from lanewise.plans.ontime import stage_transit_hours

    values = {}
    for r in stage_transit_hours(read_table(spark, root, "shipment_events")).collect():
        values.setdefault((r["ship_point"], r["ship_to"]), []).append(r["hours"])
    assert set(q) == set(values)
    for lane, vs in values.items():
        vs.sort()
        n = len(vs)
        for col, p in (("median_hours", 0.5), ("p90_hours", 0.9)):
            got = q[lane][col]
            assert got in vs
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert min(abs(rk - target) for rk in ranks) <= math.ceil(0.01 * n)


def test_late_risk_is_a_probability_learned_from_the_past(spark, data_root):
    root = f"{data_root}/sf0.01"
    risk = jobs.late_arrival_risk(spark, root)
    stats = risk.agg(F.min("late_risk"), F.max("late_risk"), F.count("*"), F.countDistinct("load_id")).collect()[0]
    assert 0 < stats[0] <= stats[1] < 1 and stats[2] == stats[3]
    # held-out check on the last six months: scores are calibrated against the
    # observed late share, and their Brier score is no worse than always
    # predicting the base rate learned up to then (beyond sampling noise)
    held = risk.where(F.col("was_measured") & (F.col("month") >= "2024-07-01")).withColumn(
        "y", F.col("was_late").cast("double"))
    m = held.agg(F.avg("y").alias("rate"), F.avg("late_risk").alias("pred"),
                 F.avg((F.col("late_risk") - F.col("y")) ** 2).alias("brier")).first()
    assert abs(m["pred"] - m["rate"]) < 0.08
    assert m["brier"] <= m["rate"] * (1 - m["rate"]) + 0.02


def test_late_risk_uses_only_earlier_months(spark, data_root):
    risk = jobs.late_arrival_risk(spark, f"{data_root}/odd")
    first = risk.agg(F.min("month")).first()[0]
    # nothing is known before the first month, so every load there gets the neutral prior
    values = {round(r[0], 12) for r in risk.where(F.col("month") == first).select("late_risk").collect()}
    assert values == {0.5}


def greedy_pairs(rows):
    """Every truck in order of arrival takes the first free pickup at its site within a day."""
    loads = {}
    for r in rows:
        loads.setdefault(r.shipment_id.strip().lstrip("0"), []).append(r)
    low = dt.datetime.min
    inbound, outbound = [], []
    for load, events in loads.items():
        carrier = max(e.carrier_id.strip() for e in events)
        top = max(e.stage for e in events)
        last = max((e.event_at, (e.ship_to or "").strip()) for e in events if e.stage == top)
        arrival = max((e.arrived_at or low) for e in events if e.stage == top)
        if arrival != low:
            inbound.append((arrival, load, last[1], carrier))
        if first := [e for e in events if e.stage == 1]:
            outbound.append((min(e.event_at for e in first), load, max(e.ship_point.strip() for e in first), carrier))
    free, pairs = sorted(outbound), set()
    for arrival, load, site, carrier in sorted(inbound):
        for taken in free:
            if taken[2] == site and taken[1] != load and arrival <= taken[0] <= arrival + dt.timedelta(days=1):
                pairs.add((site, load, taken[1], arrival, taken[0], carrier == taken[3]))
                free.remove(taken)
                break
    return pairs


def test_backhaul_pairs_match_a_greedy_search(spark, data_root):
    busy = []
    draw = random.Random(9)
    start = dt.datetime(2024, 1, 1)
    for i in range(400):
        hour = lambda: start + dt.timedelta(hours=draw.randrange(300))
        picked, arrived = hour(), draw.choice([hour(), None])
        busy.append((f"00{i}", 1, picked, draw.choice("AB"), draw.choice(["A ", "B", "C"]), arrived, draw.choice("xy")))
    made = spark.createDataFrame(busy + busy[:50], "shipment_id string, stage int, event_at timestamp_ntz, ship_point string, ship_to string, "
                                 "arrived_at timestamp_ntz, carrier_id string").repartition(5)
    for events in (made, read_table(spark, f"{data_root}/sf0.01", "shipment_events"), read_table(spark, f"{data_root}/odd", "shipment_events")):
        found = [(r.site, r.inbound_load, r.outbound_load, r.arrival, r.pickup, r.same_carrier) for r in backhaul.backhaul_pairs(events).collect()]
        assert len(found) == len(set(found)) and set(found) == greedy_pairs(events.collect())
    assert backhaul.backhaul_pairs(made.where("false")).count() == 0
