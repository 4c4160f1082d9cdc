"""Invariants: costs are conserved, and results do not depend on input order or
partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import spark_rows
from lanewise.plans import charges, contracts, ontime
from lanewise.sources.tables import Sources


def test_freight_audit_conserves_costs(spark, data_root):
    ch = Sources(spark, f"{data_root}/odd").charges
    out = charges.freight_audit_mart(ch).agg(F.sum("total")).first()[0]
    want = ch.distinct().agg(F.sum("total")).first()[0]
    assert out == want


def test_results_do_not_depend_on_partitioning(spark, data_root):
    s = Sources(spark, f"{data_root}/odd")
    ev = s.shipment_events
    shuffled = ev.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    for build in (ontime.carrier_on_time_by_month, ontime.stage_appointments, ontime.load_profile, ontime.final_stop):
        assert spark_rows(build(ev)) == spark_rows(build(shuffled))
    t = s.tenders
    tt = t.repartition(5, F.rand(seed=1))
    assert spark_rows(contracts.accepted_loads(t, "2024-12-31")) == spark_rows(contracts.accepted_loads(tt, "2024-12-31"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = spark_rows(ontime.final_reason_bucket(ev, s.reason_overrides))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == spark_rows(ontime.final_reason_bucket(ev, s.reason_overrides))


def test_fill_roll_up_conserves_line_sums(spark, data_root):
    from lanewise.plans import marts

    s = Sources(spark, f"{data_root}/sf0.01")
    hub = marts.fill_hub(s.delivery_lines, s.truck_plans, s.vehicles, s.tenders, s.locations).cache()
    by_load = marts.fill_by_load_mart(hub, marts.unit_costs(s.unit_costs))
    cols = ["gross_weight", "fill_opportunity_amt", "alloc_shipped_weight"]
    a = hub.agg(*[F.sum(c).alias(c) for c in cols]).first()
    b = by_load.agg(*[F.sum(c).alias(c) for c in cols]).first()
    for c in cols:
        assert abs((a[c] or 0) - (b[c] or 0)) < 1e-6 * max(1.0, abs(a[c] or 0))
    assert by_load.count() == hub.select("load_id", F.upper(F.trim("business_unit"))).distinct().count()
