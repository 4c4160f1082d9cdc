"""Hand-worked examples for column functions and metric branches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lanewise.functions import (
    bin_values, clean_text, combine_date_time, iso_week_label, month_label, normalize_id, pad_id,
    strip_parenthesised, week_start,
)
from lanewise.operators import join_cascade
from lanewise.plans import contracts, fill, ontime


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_normalize_id_modes(spark):
    assert one_col(spark, ["00012345678"], lambda c: normalize_id(c, "last9")) == ["012345678"]
    assert one_col(spark, ["00012345678"], lambda c: normalize_id(c, "strip_one")) == ["0012345678"]
    assert one_col(spark, ["00012345678", " 0300001234 "], normalize_id) == ["12345678", "300001234"]


def test_pad_id_only_pads_mid_lengths(spark):
    assert one_col(spark, ["12345", "123456", "12345678901"], pad_id) == ["12345", "0000123456", "12345678901"]


def test_clean_text(spark):
    assert one_col(spark, [" a ", "", " null ", "\tx y\n", None], clean_text) == ["a", None, None, "x y", None]


def test_canonical_name(spark):
    from lanewise.functions import canonical_name

    assert one_col(spark, ["  Acme   Freight\tLtd ", "ACME FREIGHT LTD", None], canonical_name) == [
        "ACME FREIGHT LTD", "ACME FREIGHT LTD", None]


def test_strip_parenthesised(spark):
    assert one_col(spark, ["A (x) B (y)"], strip_parenthesised) == ["A "]


def test_distance_bands(spark):
    assert one_col(spark, [249.0, 250.0, 999.0, 1000.0, None], bin_values, "double") == [1, 2, 3, 4, None]


def test_iso_week_label_and_week_start(spark):
    assert one_col(spark, [dt.date(2024, 12, 30), dt.date(2021, 1, 1)], iso_week_label, "date") == ["202501", "202053"]
    assert one_col(spark, [dt.date(2024, 12, 31)], week_start, "date") == [dt.date(2024, 12, 30)]


def test_month_label(spark):
    assert one_col(spark, [dt.date(2024, 1, 15), None], month_label, "date") == ["JAN 2024", None]


def test_combine_date_time(spark):
    df = spark.createDataFrame(
        [("02/01/2020", "113000"), ("02/01/2020", "11:30:00"), ("02/01/2020", None), ("31/02/2020", "1200")],
        "d string, t string",
    )
    got = [r[0] for r in df.select(combine_date_time("d", "t")).collect()]
    assert got[:3] == [dt.datetime(2020, 1, 2, 11, 30), dt.datetime(2020, 1, 2, 11, 30), dt.datetime(2020, 1, 2)]
    assert got[3] is None


EVENT_COLUMNS = (
    "shipment_id string, stage int, event_at timestamp_ntz, first_appt timestamp_ntz, planned_end timestamp_ntz, "
    "requested_to timestamp_ntz, arrived_at timestamp_ntz, load_end_at timestamp_ntz, carrier_id string, "
    "ship_point string, ship_to string, reason_bucket string"
)


def events(spark, rows):
    df = spark.createDataFrame(rows, EVENT_COLUMNS)
    return df.withColumns({"origin_zone": F.lit("Z1"), "service": F.lit("TL")})


def t(h, d=1):
    return dt.datetime(2020, 1, d, h)


def test_arrival_verdict_branches(spark):
    ev = events(spark, [
        # equal to the appointment: on time
        ("01", 1, t(1), t(10), None, None, t(10), None, "C", "P", "1", None),
        # appointment 31/12/2019, arrival 02/01/2020: late (timestamps, not text)
        ("02", 1, t(1), dt.datetime(2019, 12, 31, 12), None, None, t(12, 2), None, "C", "P", "1", None),
        # no appointment: requested 12:00, arrival 11:00: on time
        ("03", 1, t(1), None, None, t(12), t(11), None, "C", "P", "1", None),
        # earliest rows lack an appointment, a later row has one: the requested time decides
        ("04", 1, t(1), None, None, t(12), t(13), None, "C", "P", "1", None),
        ("04", 1, t(2), t(20), None, None, None, None, "C", "P", "1", None),
        # unknown arrival
        ("05", 1, t(1), t(10), None, None, None, None, "C", "P", "1", None),
    ])
    got = {r["load_id"]: r["verdict"] for r in ontime.arrival_verdicts(ev).collect()}
    assert got == {"1": "on_time", "2": "late", "3": "on_time", "4": "late", "5": None}


def test_two_stages_on_time_score_half(spark):
    ev = events(spark, [
        ("7", 1, t(1), t(10), None, None, t(9), None, "C", "P", "1", None),
        ("7", 2, t(2), t(10), None, None, t(9), None, "C", "P", "1", None),
    ])
    row = ontime.carrier_delivery_on_time(ev).collect()[0]
    assert (row["max_stage"], row["score"]) == (2, 0.5)


def test_award_gap_counts_equal_awards_once(spark):
    rows = [("2024-01-01", "Z", "S", "D", c, "TL", "n", "A1", "Weekly", "p", a) for c, a in (("c1", 10.0), ("c2", 10.0), ("c3", 5.0))]
    act = spark.createDataFrame(rows, "report_date string, origin_zone string, origin_site string, dest_code string, "
                                "carrier_id string, service string, carrier_name string, rate_code string, "
                                "allocation_type string, allocation_profile string, award double")
    got = sorted((r["annual_award"], r["lane_award"], r["award_gap"]) for r in contracts.award_gap(act).collect())
    assert got == [(260.0, 780.0, -520.0), (520.0, 780.0, -260.0), (520.0, 780.0, -260.0)]


def test_join_cascade_takes_each_attribute_from_first_hit(spark):
    fact = spark.createDataFrame([("O1", "L1"), (None, "L1"), ("O2", "L2")], "order_id string, load_id string")
    lookup = spark.createDataFrame([("O1L1", "Late", None), ("O1", "Carrier", "weather"), ("L1", None, "load")],
                                   "match_key string, bucket string, reason string")
    out = join_cascade(fact, ["order_id", "load_id"], lookup, "match_key",
                       [F.concat("order_id", "load_id"), F.col("order_id"), F.col("load_id")], ["bucket", "reason"]).collect()
    assert {r["order_id"]: (r["bucket"], r["reason"]) for r in out} == {"O1": ("Late", "weather"), None: (None, "load"), "O2": (None, None)}


FILL_BASE = dict(
    lane_class="dense", load_cost=910.0, weight_capacity=45500.0, max_pallets=30.0, listed_origin=False,
    planned_weight=40000.0, planned_volume=3000.0, shipped_weight=39000.0, shipped_volume=2545.0,
    weight_share=1.0, volume_share=1.0, pallet_spots=None, floor_positions=20.0, net_volume=100.0,
)
FILL_SCHEMA = (
    "lane_class string, load_cost double, weight_capacity double, max_pallets double, listed_origin boolean, "
    "planned_weight double, planned_volume double, shipped_weight double, shipped_volume double, "
    "weight_share double, volume_share double, pallet_spots double, floor_positions double, net_volume double, "
    "load_density double"
)
BUCKETS = ["floor_full_amt", "increment_amt", "segment_amt", "last_truck_amt", "cut_amt", "unplanned_amt",
           "fill_opportunity_amt"]


@pytest.mark.parametrize("change, expected", [
    ({}, [0, 20, 90, 0, 20, 0, 130]),
    ({"floor_positions": 30.0}, [110, 20, 0, 0, 20, 0, 150]),
    ({"pallet_spots": 30.0}, [110, 20, 0, 110, 20, 0, 260]),
    ({"listed_origin": True}, [0, 20, 110, 0, 20, 0, 150]),
    ({"planned_weight": 0.0, "planned_volume": 0.0}, [0, 0, 0, 0, 0, 130, 130]),
    ({"lane_class": "light", "load_cost": 3533.0}, [0, 0, 533, 0, 35.33, 0, 568.33]),
])
def test_fill_buckets_worked_examples(spark, change, expected):
    row = {**FILL_BASE, **change}
    row["load_density"] = row["shipped_weight"] / row["shipped_volume"]
    frame = spark.createDataFrame([tuple(row[k.split()[0]] for k in FILL_SCHEMA.split(", "))], FILL_SCHEMA)
    out = fill.fill_opportunity(frame).collect()[0]
    assert [round(out[b], 2) for b in BUCKETS] == expected


def test_week_label_styles(spark):
    assert one_col(spark, [dt.date(2021, 1, 1)], lambda c: iso_week_label(c, "ww/yyyy"), "date") == ["53/2020"]


def test_exemptions_and_counting_units(spark):
    from lanewise.plans import hub

    rows = spark.createDataFrame(
        [("L1", "PO1", "Shop A", "1", "K1", "Late", "Y"),     # exempt ship-to: on time
         ("L2", "PO2", "Shop B", "2", "K2", "Late", "Y"),     # exempt only with carriers K8 and K9: stays late
         ("L3", "PO3", "Shop C", "3", "K3", "On Time", "Y"),  # overridden to on time: on time only
         ("L4", "PO4", "Shop C", "3", "K3", "Late", "N"),     # not measurable: no unit
         ("L5", "PO5", "Shop B", "2 ", "K9", None, "Y"),      # exempt with this carrier
         ("L6", "PO6", "Shop D", None, "K9", "Late", "Y")],   # no ship-to: never exempt
        "load_id string, purchase_order string, customer string, ship_to string, carrier_id string, final_bucket string, measurable string")
    ex = spark.createDataFrame([("1", None), ("1", "K7"), ("2", "K9 "), ("2", "K9 "), ("2", "K8"), (None, None)], "ship_to string, carrier_id string")
    out = hub.counting_units(hub.apply_exemptions(rows, ex), load_unit_customers=("Shop C",))
    got = {r["load_id"]: (r["final_bucket"], r["measurable_unit"], r["on_time_unit"], r["late_unit"]) for r in out.collect()}
    assert got == {
        "L1": ("On Time", "PO1", "PO1", None),
        "L2": ("Late", "PO2", None, "PO2"),
        "L3": ("On Time", "L3", "L3", None),
        "L4": ("Late", None, None, None),
        "L5": ("On Time", "PO5", "PO5", None),
        "L6": ("Late", "PO6", None, "PO6"),
    }


def test_space_loss_worked_example(spark):
    # one dense load with two lines; the expected values restate the documented formulas
    schema = ("load_id string, gross_weight double, net_weight double, planned_weight double, planned_volume double, "
              "planned_gross_weight double, planned_net_weight double, net_volume double, load_cost double, "
              "load_density double")
    rows = [("L", 1320.0, 1188.0, 20000.0, 2000.0, 1000.0, 900.0, 395.0, 3948.0, 20.0),
            ("L", 700.0, 634.0, 20000.0, 2000.0, 500.0, 400.0, 395.0, 3948.0, 20.0)]
    out = {r["gross_weight"]: r for r in fill.space_loss(spark.createDataFrame(rows, schema)).collect()}
    pallets = [round(132 / 66), round(66 / 66)]
    pallet_load = sum(pallets) / 2
    c = 3948.0
    nw = [20000 - 6.222222 * p for p in pallets]
    nv = [2000 - 6.222222 * p for p in pallets]
    density = (sum(nw) / 2) / (sum(nv) / 2)
    ratio = (45500 * 900 / 1000 + 45500 * 400 / 500) / 2
    max_net = max(ratio / density, 3128.0)
    frac = pallet_load * 6.22222 / 3950
    r = out[1320.0]
    assert r["pallets_est"] == 2 and r["pallet_load"] == pallet_load
    assert abs(r["pallet_impact_amt"] - pallet_load * 6.22222 / 3948 * c) < 1e-9
    assert abs(r["pallet_impact_pct"] - frac) < 1e-12
    assert abs(r["operating_space_amt"] - 0.11 * c) < 1e-9
    assert abs(r["net_fill_rate"] - 790 / 3950) < 1e-12 and abs(r["case_impact_amt"] - 790 / 3950 * c) < 1e-9
    assert abs(r["max_net_volume"] - max_net) < 1e-6
    assert abs(r["density_gap_pct"] - (1 - max_net / 3950 - 0.11 - frac)) < 1e-9
    light = fill.space_loss(spark.createDataFrame([rows[0][:-1] + (10.0,)], schema)).first()
    assert light["density_gap_pct"] == 0.0 and light["density_gap_amt"] == 0.0


def test_fill_freight_class_and_order_links(spark):
    df = spark.createDataFrame([(" ", "C"), ("", "i"), ("X", "E"), ("2001", None), ("P2101", "C")], "s string, c string")
    got = [r[0] for r in df.select(fill.fill_freight_class(F.col("s"), F.col("c"))).collect()]
    assert got == ["customer", "interplant", None, "customer", None]
    links = spark.createDataFrame(
        [("O1", "0300", dt.datetime(2024, 1, 1)), ("O1", "0301", dt.datetime(2024, 2, 1)), (" O2", "302", None)],
        "order_id string, shipment_id string, loaded timestamp_ntz")
    assert {(r.order_id, r.link_load_id) for r in fill.current_order_links(links).collect()} == {("O1", "301"), ("O2", "302")}


def test_combine_date_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("10/03/2024", "023000")], "d string, t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on that day; a zone-less timestamp keeps it
        got = df.select(combine_date_time("d", "t").alias("x")).collect()[0]["x"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 3, 10, 2, 30)


def test_audit_stamp(spark):
    from lanewise.functions import audit_stamp

    stamp = dt.datetime(2024, 12, 31, 23, 59, 30, 250000)
    assert spark.range(1).select(audit_stamp(stamp).alias("s")).first()["s"] == stamp
