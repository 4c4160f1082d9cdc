"""Service-code map: service codes with their transport mode, appended to a
code-map table without repeating a pair already present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions.rules import decode_codes
from lanewise.session import path_exists
from lanewise.sources import sinks

# Transport mode labels by the mode code carried on tenders.
MODE_LABELS = {"TRUCK": "Truckload", "INTERMODAL": "Intermodal", "OCEAN": "Ocean"}


def service_code_pairs(tenders: DataFrame) -> DataFrame:
    """Distinct (service code, transport mode) pairs observed on tenders."""
    mode = F.upper(F.trim("mode"))
    return tenders.select(
        F.trim("service").alias("service_code"),
        decode_codes(mode, MODE_LABELS, default=F.initcap(mode)).alias("transport_mode"),
    ).where(F.col("service_code").isNotNull() & (F.col("service_code") != "")).distinct()


def append_code_map(spark: SparkSession, pairs: DataFrame, location: str) -> DataFrame:
    """Append the pairs that the code map does not hold yet and return the map.

    The map is republished as a new version (existing rows plus new pairs),
    so appending the same pairs again changes nothing, also where the mode is NULL.
    """
    schema = "service_code string, transport_mode string"
    if path_exists(spark, f"{location}/commits"):
        current = sinks.read_published(spark, location)
    else:
        current = spark.createDataFrame([], schema)
    return sinks.publish_table(current.unionByName(pairs).distinct(), location)
