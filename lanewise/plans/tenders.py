"""Tender-event building blocks: load keys, last tender rows, acceptance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.text import load_key, upper_trimmed


def distinct_tenders(tenders: DataFrame) -> DataFrame:
    """Exact repeated tender rows counted once, with the normalized ``load_id`` key."""
    return tenders.distinct().withColumn("load_key_", load_key("load_id")).drop("load_id").withColumnRenamed(
        "load_key_", "load_id"
    )


def last_rows(tenders: DataFrame) -> DataFrame:
    """All rows at each load's latest tender event time (ties kept), with
    ``_all_accepted`` telling whether every one of them is an acceptance."""
    w = Window.partitionBy("load_id")
    t = tenders.withColumn("_t", F.max("event_at").over(w)).where(F.col("event_at") == F.col("_t")).drop("_t")
    acc = F.coalesce(upper_trimmed("event_type") == "TENDACC", F.lit(False))
    return t.withColumn("_all_accepted", F.min(acc.cast("int")).over(w) == 1)


def accepted_last_rows(tenders: DataFrame) -> DataFrame:
    """Last rows of loads whose last tender event is an acceptance."""
    return last_rows(tenders).where("_all_accepted").drop("_all_accepted")
