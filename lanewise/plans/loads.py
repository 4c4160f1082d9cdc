"""Load structure and retention: consolidation chains and event-month retention."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.dates import month_start
from lanewise.functions.text import load_key
from lanewise.session import ensure_checkpoint_dir


def parent_links(events: DataFrame) -> DataFrame:
    """One parent per child load: the least parent naming it as child (a load
    is never its own parent)."""
    links = events.where(F.trim("child_shipment_id") != "").select(
        load_key("shipment_id").alias("parent"), load_key("child_shipment_id").alias("child")
    ).where(F.col("parent") != F.col("child"))
    return links.groupBy("child").agg(F.min("parent").alias("parent"))


def consolidation_chains(events: DataFrame) -> DataFrame:
    """Resolve each consolidated child load to its root parent load.

    Pointer jumping: each round joins the frontier with itself, doubling the
    distance covered, so a chain of length d resolves in about log2(d) rounds
    of distributed joins.  Each round is checkpointed to the shared checkpoint
    folder, which cuts the lineage and survives lost executors.  A chain that
    is still unresolved after enough rounds to cover every link revisits a
    load, and gets NULL root and depth.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    links = parent_links(events).checkpoint()
    n_links = links.count()
    # state: each child, its current ancestor and the number of links walked to reach it
    state = links.select(F.col("child").alias("node"), F.col("parent").alias("anc"), F.lit(1).cast("bigint").alias("depth"))
    max_rounds = max(1, math.ceil(math.log2(n_links + 1)) + 1)
    for _ in range(max_rounds):
        nxt = state.alias("s").join(
            state.select(F.col("node").alias("_n"), F.col("anc").alias("_a"), F.col("depth").alias("_d")),
            F.col("s.anc") == F.col("_n"), "left",
        )
        advanced = nxt.select(
            F.col("node"),
            F.coalesce(F.col("_a"), F.col("anc")).alias("anc"),
            (F.col("depth") + F.coalesce(F.col("_d"), F.lit(0))).alias("depth"),
            F.col("_n").isNotNull().alias("_moved"),
        ).checkpoint()
        moving = advanced.where("_moved").limit(1).count()
        state = advanced.drop("_moved")
        if moving == 0:
            break
    roots = links.select(F.col("child").alias("_c"))
    resolved = state.join(roots, state["anc"] == roots["_c"], "left_anti").select(
        F.col("node").alias("load_id"), F.col("anc").alias("root_load_id"), F.col("depth").cast("int").alias("depth")
    )
    return links.select(F.col("child").alias("load_id")).join(resolved, "load_id", "left")


def store_events_by_month(events: DataFrame, table: str) -> None:
    """Store events as a catalog table partitioned by the month of ``event_at``."""
    events.withColumn("event_month", month_start("event_at")).write.mode("overwrite").partitionBy(
        "event_month").saveAsTable(table)


def drop_partitions_before(spark, table: str, column: str, cutoff: date) -> list[str]:
    """Drop every date partition of ``table`` whose ``column`` value is before
    ``cutoff``; for a managed table the partition's files go with it.

    The partition list comes from the catalog (one entry per partition value,
    bounded by the calendar); each old partition is dropped with
    ``ALTER TABLE ... DROP PARTITION``.
    """
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    dropped = []
    for spec in parts:
        value = spec.split("=", 1)[1]
        if value < cutoff.isoformat():
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = DATE'{value}') PURGE")
            dropped.append(value)
    return dropped


def retention_cutoff(as_of: date, months: int = 12) -> date:
    """First day of ``as_of``'s month minus ``months - 1`` months."""
    m = as_of.year * 12 + (as_of.month - 1) - (months - 1)
    return date(m // 12, m % 12 + 1, 1)


def events_retention_purge(events: DataFrame, table: str, as_of: date, months: int = 12) -> DataFrame:
    """Store events by month, drop months older than the retention window, and
    report the rows that remain per month (repeated rows included)."""
    spark = events.sparkSession
    store_events_by_month(events, table)
    drop_partitions_before(spark, table, "event_month", retention_cutoff(as_of, months))
    return spark.table(table).groupBy(F.col("event_month").alias("month")).agg(F.count(F.lit(1)).alias("row_count"))
