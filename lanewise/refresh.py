"""Publishes the reporting tables, each after those it is made from.

The two hubs are expensive, and most other tables read one of them.  Here a
table is always made from published versions of the tables it depends on: in a
full run from those of the same run, and on its own from the newest ones, as
long as the source files are still the same.  Every published row carries the
time of its run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.dates import audit_stamp
from lanewise.plans import carrier, charges, marts, ontime
from lanewise.session import output_location
from lanewise.sources import sinks
from lanewise.sources.tables import Sources, files_state, listed_origins

STAMP = "last_update_utc"


@dataclass(frozen=True)
class Report:
    """How a table is made: from the sources, and from other published tables."""

    build: Callable[[Refresh], DataFrame]
    reads: tuple[str, ...]
    partition_by: tuple[str, ...] = ()


class Refresh:
    """One run over the source tables under ``root``; a table is made at most once in it."""

    def __init__(self, spark: SparkSession, root: str, as_of: date, run_at: datetime | None = None, full: bool = False):
        self.spark, self.root, self.as_of, self.full = spark, root, as_of, full
        self.run_at = run_at or datetime.now(UTC)
        self.sources = Sources(spark, root)
        self.made: dict[str, DataFrame] = {}
        self.measures: tuple[DataFrame, ...] = ()

    def publish(self, name: str) -> DataFrame:
        """Make a table and replace its published rows; returns these without the time of the run."""
        report = REPORTS[name]
        state = files_state(self.spark, self.root, self.reads(name))
        stamped = report.build(self).withColumn(STAMP, audit_stamp(self.run_at))
        self.made[name] = sinks.publish_table(
            stamped, output_location(self.spark, name), partition_by=list(report.partition_by), source=state)
        return self.made[name].drop(STAMP)

    def table(self, name: str) -> DataFrame:
        """A published table that another one is made from."""
        if name not in self.made:
            state = files_state(self.spark, self.root, self.reads(name))
            published = sinks.published_from(self.spark, output_location(self.spark, name), state)
            if published is None:
                return self.publish(name)
            self.made[name] = published
        return self.made[name].drop(STAMP)

    def reads(self, name: str) -> list[str]:
        """The source tables behind a table, also through others."""
        return sorted({source for table in REPORTS[name].reads for source in (self.reads(table) if table in REPORTS else [table])})


def on_time_hub(run: Refresh) -> DataFrame:
    s = run.sources
    return marts.on_time_hub(s.shipment_events, s.reason_overrides, s.locations, s.tenders, s.delivery_lines, s.charges,
                             exemptions=s.exempt_customers)


def fill_hub(run: Refresh) -> DataFrame:
    s = run.sources
    return marts.fill_hub(s.delivery_lines, s.truck_plans, s.vehicles, s.tenders, s.locations,
                          listed_origins(s.parameters), order_links=s.order_links)


def weekly_measures(run: Refresh) -> tuple[DataFrame, ...]:
    """Deliveries, loading and truck fill per week and lane; a full run keeps them, as both scorecards read them."""
    if run.measures:
        return run.measures
    events, days = run.sources.shipment_events, marts.summary_week_days(run.sources.tender_summary)
    loading = ontime.loading_on_time_mart(events, with_lane=True)
    measures = (marts.weekly_delivery(events, days), marts.weekly_loading(loading, days),
                marts.weekly_fill(run.table("fill_by_load_mart"), days))
    if run.full:
        run.measures = measures = tuple(measure.persist() for measure in measures)
    return measures


# In an order in which every table comes after those it is made from.
REPORTS = {
    "on_time_hub": Report(on_time_hub, (
        "shipment_events", "reason_overrides", "locations", "tenders", "delivery_lines", "charges", "exempt_customers"), ("ship_month",)),
    "customer_on_time_mart": Report(lambda run: marts.customer_on_time_mart(run.table("on_time_hub")), ("on_time_hub",)),
    "interplant_on_time_mart": Report(
        lambda run: marts.interplant_on_time_mart(run.table("customer_on_time_mart")), ("customer_on_time_mart",)),
    "loading_on_time_mart": Report(lambda run: ontime.loading_on_time_mart(run.sources.shipment_events), ("shipment_events",)),
    "freight_audit_mart": Report(lambda run: charges.freight_audit_mart(run.sources.charges), ("charges",)),
    "carrier_lane_mart": Report(lambda run: carrier.carrier_lane_mart(run.sources.tender_summary), ("tender_summary",)),
    "carrier_shipment_mart": Report(
        lambda run: carrier.carrier_shipment_mart(run.sources.tenders, run.sources.tender_summary, run.sources.locations),
        ("tenders", "tender_summary", "locations")),
    "contract_vs_actual_mart": Report(
        lambda run: marts.contract_vs_actual_mart(run.sources.tariffs, run.sources.tenders, run.as_of), ("tariffs", "tenders")),
    "fill_hub": Report(fill_hub, (
        "delivery_lines", "truck_plans", "vehicles", "tenders", "locations", "order_links", "parameters")),
    "fill_by_load_mart": Report(
        lambda run: marts.fill_by_load_mart(run.table("fill_hub"), marts.unit_costs(run.sources.unit_costs)), ("fill_hub", "unit_costs")),
    "scorecard_by_tender": Report(
        lambda run: marts.scorecard_by_tender(run.sources.tender_summary, *weekly_measures(run)),
        ("tender_summary", "shipment_events", "fill_by_load_mart")),
    "scorecard_by_delivery": Report(
        lambda run: marts.scorecard_by_delivery(run.sources.tender_summary, *weekly_measures(run), run.sources.locations),
        ("tender_summary", "shipment_events", "fill_by_load_mart", "locations")),
}


def reporting_refresh(spark: SparkSession, root: str, as_of: date, run_at: datetime) -> DataFrame:
    """Publish all reporting tables and list them with the rows found in each (table_name, row_count, last_update_utc).

    ``run_at`` is in UTC.  A run on the same sources replaces the tables' rows
    and adds none.
    """
    run = Refresh(spark, root, as_of, run_at, full=True)
    try:
        for name in REPORTS:
            run.publish(name)
    finally:
        for measure in run.measures:
            measure.unpersist()
    counts = [table.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, table in run.made.items()]
    return reduce(DataFrame.unionByName, counts).withColumn(STAMP, audit_stamp(run_at))
