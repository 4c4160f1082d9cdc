"""Freight transport analytics on Spark.

Turns shipment events, carrier tenders, freight charges, tariffs and delivery
lines into on-time performance, freight cost, contract coverage, truck fill and
weekly network scorecard tables.  Everything is expressed with the DataFrame
API so Catalyst can prune, push down and plan the work; business rules and the
reporting date are passed in as arguments.

Layout:

* ``functions``  column expressions (id keys, text cleaning, dates, safe maths)
* ``operators``  reusable relational building blocks (dedupe, latest-per-key,
  size-checked broadcast joins, fallback joins, unpivot ...)
* ``sources``    declared input schemas, readers, landing-file parsing, sinks
* ``plans``      the freight metrics and reporting tables
* ``streaming``  incremental ingestion and continuously maintained tables
* ``jobs``       one function per report, taking ``(spark, data_root)``
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
