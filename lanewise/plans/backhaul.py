"""Trucks that finish at a site, matched with loads that leave it soon after."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.plans.events import with_load_key

PAIR = "site string, inbound_load string, outbound_load string, arrival timestamp_ntz, pickup timestamp_ntz, wait_hours double, same_carrier boolean"


def load_ends(events: DataFrame) -> DataFrame:
    """Per load: where and when it finished, where and when it was first picked up, and its carrier."""
    first_stage = lambda column: F.when(F.col("stage") == 1, column)
    return with_load_key(events).groupBy("load_id").agg(
        F.max(F.struct("stage", "event_at", F.trim("ship_to").alias("site")))["site"].alias("final_site"),
        F.max(F.struct("stage", "arrived_at"))["arrived_at"].alias("arrival"),
        F.max(first_stage(F.trim("ship_point"))).alias("first_site"), F.min(first_stage(F.col("event_at"))).alias("pickup"),
        F.max(F.trim("carrier_id")).alias("carrier_id"))


def match(longest_wait: timedelta):
    """Serves each pickup to the truck that has waited longest, from rows in order of site and time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, here = deque(), None
        for batch in batches:
            found = []
            for site, at, leaves, load, carrier in zip(*(batch.column(name).to_pylist() for name in ("site", "at", "leaves", "load_id", "carrier_id"))):
                if site != here:
                    waiting, here = deque(), site
                if not leaves:
                    waiting.append((at, load, carrier))
                    continue
                while waiting and waiting[0][0] < at - longest_wait:
                    waiting.popleft()
                # A truck doesn't take over the load that it brings, but stays in line for the next one.
                place = next((i for i, (_, other, _) in enumerate(waiting) if other != load), None)
                if place is not None:
                    arrival, inbound, brought_by = waiting[place]
                    del waiting[place]
                    found.append((site, inbound, load, arrival, at, (at - arrival) / timedelta(hours=1), carrier == brought_by))
            kinds = (pa.string(), pa.string(), pa.string(), pa.timestamp("us"), pa.timestamp("us"), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)],
                                             names=[column.split()[0] for column in PAIR.split(", ")])

    return run


def backhaul_pairs(events: DataFrame, longest_wait: timedelta = timedelta(hours=24)) -> DataFrame:
    """Pairs of an inbound load and the outbound load that its truck could take over at the same site.

    Trucks are served in the order in which they arrive; each gets the first
    pickup from then on, up to ``longest_wait`` later, that no earlier truck
    took.  Who gets a pickup depends on all trucks before, so a site's loads pass
    through one task, in order of time; it remembers only the trucks that wait.
    """
    loads = load_ends(events)
    arriving = loads.select(F.col("final_site").alias("site"), F.col("arrival").alias("at"), F.lit(False).alias("leaves"), "load_id", "carrier_id")
    leaving = loads.select(F.col("first_site").alias("site"), F.col("pickup").alias("at"), F.lit(True).alias("leaves"), "load_id", "carrier_id")
    # Most loads end at customers, from where nothing leaves.
    arriving = arriving.join(leaving.select("site").distinct(), "site", "left_semi")
    order = ["site", "at", "leaves", "load_id"]
    moves = arriving.union(leaving).where("site IS NOT NULL AND at IS NOT NULL")
    return moves.repartition("site").sortWithinPartitions(*order).mapInArrow(match(longest_wait), PAIR)
