"""Small, hand-checked cases for the generic operators and column functions."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lanewise.functions import (
    annualize, clamp_min, classify_by_rules, compose_key, decode_codes, fill_default, flag_when, lenient_cast,
    pick_column, safe_divide,
)
from lanewise.functions.rules import Rule
from lanewise.operators import (
    attach_group_total, coalesce_pairs, collapse_max, date_spine, dense_count, derive_columns, earliest_per_key,
    filter_present, filter_trailing_days, first_last_value, join_fallback, join_membership_flag, last_n_periods,
    latest_per_key, mark_ends, max_then_sum, project_rename, rows_at_extreme, unpivot_columns,
)


def test_column_functions(spark):
    df = spark.createDataFrame([("a", "b", 10.0, 0.0, "Weekly", -3.0, " 12 ")], "x string, y string, n double, z double, p string, m double, t string")
    r = df.select(
        compose_key(["x", "y"], "-").alias("k"), compose_key(["x", F.lit(None).cast("string")]).alias("k2"),
        safe_divide("n", "z").alias("q"), annualize("n", "p").alias("a"), clamp_min("m").alias("c"),
        clamp_min(F.lit(None).cast("double")).alias("c2"), lenient_cast("t", "int").alias("i"),
        lenient_cast("x", "int").alias("i2"), decode_codes("x", {"a": "Alpha"}).alias("d"),
        decode_codes("y", {"a": "Alpha"}, default=F.col("y")).alias("d2"),
        fill_default(F.lit(" "), "none").alias("f"), flag_when(F.lit(None).cast("boolean")).alias("g"),
        pick_column(F.lit("2"), {"1": "x", "2": "y"}).alias("h"),
    ).first()
    assert (r.k, r.k2, r.q, r.a, r.c, r.c2, r.i, r.i2, r.d, r.d2, r.f, r.g, r.h) == (
        "a-b", None, None, 520.0, 0.0, None, 12, None, "Alpha", "b", "none", False, "b")


def test_classify_by_rules_first_match_wins(spark):
    rules = [Rule("Export", isin={"country": ["ca", "mx"]}), Rule("Club", like={"name": "%CLUB%"}),
             Rule("Retail", not_like={"name": "%DEPOT%"}, equals={"country": "US"})]
    df = spark.createDataFrame([("CA", "BIG CLUB"), ("US", "BIG CLUB"), ("US", "SHOP"), ("US", "DEPOT 1")], "country string, name string")
    got = [r[0] for r in df.select(classify_by_rules(rules, "Other")).collect()]
    assert got == ["Export", "Club", "Retail", "Other"]


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, None, "b", " x "), (2, "a", "c", "  ")], "id int, p string, q string, s string")
    out = coalesce_pairs(df, [("p", "q")])
    assert [r.p for r in out.orderBy("id").collect()] == ["b", "a"]
    assert [r.id for r in filter_present(df, ["s"]).collect()] == []
    assert [r.id for r in filter_present(df.withColumn("s", F.lit("ok")), ["s"], sentinels=["ok"]).collect()] == []
    proj = project_rename(df, {"key": "id", "label": F.upper("q")})
    assert proj.columns == ["key", "label"]
    layered = derive_columns(df, [{"a": F.col("id") + 1}, {"b": F.col("a") * 2}])
    assert [r.b for r in layered.orderBy("id").collect()] == [4, 6]
    un = unpivot_columns(df, ["id"], ["p", "q"], "key", "val")
    assert un.count() == 4 and un.where(F.col("val").isNull()).count() == 1


def test_trailing_days_and_spine(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2023, 1, 1),), (dt.date(2025, 6, 1),), (None,)], "d date")
    kept = filter_trailing_days(df, "d", 30, "2024-01-15").collect()
    assert sorted(r.d for r in kept) == [dt.date(2024, 1, 1), dt.date(2025, 6, 1)]
    b = spark.createDataFrame([(dt.date(2024, 1, 30), dt.date(2024, 2, 2)), (dt.date(2024, 3, 2), dt.date(2024, 3, 1))],
                              "start date, stop date")
    assert [r.day.day for r in date_spine(b).collect()] == [30, 31, 1, 2]


def test_ranking_operators(spark):
    df = spark.createDataFrame(
        [("A", 1, "x"), ("A", 3, "y"), ("A", 3, "z"), ("A", None, "n"), ("B", 2, "w")], "k string, o int, v string")
    assert {(r.k, r.v) for r in latest_per_key(df, ["k"], ["o"], ["v"]).collect()} == {("A", "z"), ("B", "w")}
    assert {(r.k, r.v) for r in earliest_per_key(df, ["k"], ["o"], ["v"]).collect()} == {("A", "n"), ("B", "w")}
    assert sorted(r.v for r in rows_at_extreme(df, ["k"], "o").collect()) == ["w", "y", "z"]
    ends = mark_ends(df.where("o is not null"), ["k"], ["o", "v"])
    assert {r.v for r in ends.where("is_first").collect()} == {"x", "w"}
    assert {r.v for r in ends.where("is_last").collect()} == {"z", "w"}
    fl = {r.k: (r.first_v, r.last_v) for r in first_last_value(df.where("o is not null and v <> 'y'"), ["k"], "o", "v").collect()}
    assert fl == {"A": ("x", "z"), "B": ("w", "w")}
    assert [r.o for r in last_n_periods(df, "o", 2).collect()] == [3, 2]
    sc = {r.k: r.stop_count for r in dense_count(df.withColumn("v", F.when(F.col("o").isNull(), None).otherwise(F.col("v"))), ["k"], "v").collect()}
    assert sc == {"A": 4, "B": 1}


def test_aggregation_operators(spark):
    df = spark.createDataFrame([("L", "d1", 5.0, 1.0), ("L", "d1", 7.0, None), ("L", "d2", 1.0, 3.0)], "l string, d string, w double, v double")
    assert max_then_sum(df, ["l", "d"], ["l"], ["w", "v"]).first().asDict() == {"l": "L", "w": 8.0, "v": 4.0}
    assert collapse_max(df, ["l"]).first().asDict() == {"l": "L", "d": "d2", "w": 7.0, "v": 3.0}
    tot = attach_group_total(df, ["l"], {"tw": F.sum("w")})
    assert {r.tw for r in tot.collect()} == {13.0}


def test_join_operators(spark):
    left = spark.createDataFrame([("o1", "s1", "z1"), ("o2", "s2", "z9"), ("o3", "s9", "z8")], "oid string, site string, zone string")
    right = spark.createDataFrame([("z1", "s1", 10), ("z2", "s2", 20)], "zone string, site string, n int")
    out = {r.oid: r.r_n for r in join_fallback(left, right, [{"zone": "zone"}, {"site": "site"}]).collect()}
    assert out == {"o1": 10, "o2": 20, "o3": None}
    from lanewise.operators import join_right

    kept = join_right(right.select("zone", "n"), left.select("zone", "oid"), "zone").collect()
    assert sorted((r.oid, r.n) for r in kept) == [("o1", 10), ("o2", None), ("o3", None)]
    members = spark.createDataFrame([("s1",)], "site string")
    flags = {r.oid: r.listed for r in join_membership_flag(left, members, "site", "listed").collect()}
    assert flags == {"o1": True, "o2": False, "o3": False}


def test_spread_null_key_balances_and_never_matches(spark):
    from lanewise.operators import spread_null_key

    # a third of the rows lack the join key
    rows = [(i, None if i % 3 == 0 else f"k{i % 50}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, k string").withColumn("jk", spread_null_key(F.col("k"), F.col("id")))
    sizes = df.repartition(8, "jk").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 1000
    right = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "jk string, v int")
    joined = df.join(right, "jk", "left")
    assert joined.count() == 3000 and joined.where(F.col("k").isNull() & F.col("v").isNotNull()).count() == 0
