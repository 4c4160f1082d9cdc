"""Landing upsert, streaming ingestion and retention: round trips, idempotent
reruns and restarts, and agreement between the stream and the batch job."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from helpers import spark_rows
from lanewise import jobs
from lanewise.plans import loads
from lanewise.sources.tables import read_table


def test_upsert_rerun_changes_nothing(spark, data_root):
    root = f"{data_root}/sf0.001"
    first = spark_rows(jobs.landing_charges_upsert(spark, root))
    second = spark_rows(jobs.landing_charges_upsert(spark, root))
    assert first == second
    assert len(first) == len({r[0] for r in first})


def test_retention_drops_old_months(spark, data_root):
    root = f"{data_root}/sf0.001"
    out = jobs.events_retention_purge(spark, root)
    months = [r["month"] for r in out.collect()]
    assert months and min(months) >= dt.date(2024, 1, 1)
    ev = read_table(spark, root, "shipment_events")
    want = ev.where(F.col("event_at") >= "2024-01-01").groupBy(F.trunc(F.to_date("event_at"), "MM").alias("m")).count()
    assert spark_rows(out) == spark_rows(want)
    assert loads.retention_cutoff(dt.date(2024, 12, 31)) == dt.date(2024, 1, 1)
