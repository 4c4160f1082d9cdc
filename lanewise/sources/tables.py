"""Readers for the freight source tables and for versioned dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.sources.schemas import SCHEMAS, schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root`` with its declared schema.

    Tables without a declared schema are read as stored.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(root, name))


class Sources:
    """Lazy access to the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def current_rows(dim: DataFrame, flag: str = "is_current", **equals: str) -> DataFrame:
    """Current rows of a versioned dimension (flag Y, trimmed, any case),
    optionally restricted by trimmed equality on other columns."""
    cond = F.upper(F.trim(F.col(flag))) == "Y"
    for k, v in equals.items():
        if v is not None:
            cond = cond & (F.trim(F.col(k)) == v)
    return dim.where(cond)


def current_locations(locations: DataFrame, channel_id: str | None = None) -> DataFrame:
    """Current rows of the location dimension, optionally of one channel.

    A location with two current versions gives two rows; one with none gives none.
    """
    return current_rows(locations, channel_id=channel_id).select(
        "location_id", "version", "kind", "name", "state", "postal", "site",
        "channel_id", "channel_name", "key_account",
    )


def parameter_rows(params: DataFrame, group: str | None = None,
                   group_col: str = "group", name_col: str = "name", value_col: str = "value") -> DataFrame:
    """Name/value parameter rows, optionally of one group (trimmed match)."""
    out = params
    if group is not None:
        out = out.where(F.trim(F.col(group_col)) == group)
    return out.select(
        F.trim(F.col(group_col)).alias("group"),
        F.trim(F.col(name_col)).alias("name"),
        F.col(value_col).cast("string").alias("value"),
    )


def listed_origins(params: DataFrame) -> DataFrame:
    """Origins whose fill is judged by what shipped, as (value, whole): whole zones, and starts of zones."""
    rows = parameter_rows(params, group_col="param_group").where(F.col("group").isin("LISTED_ZONE", "LISTED_PREFIX"))
    return rows.select("value", (F.col("group") == "LISTED_ZONE").alias("whole"))


def files_state(spark: SparkSession, root: str, names: list[str]) -> str:
    """A text that changes when a file behind one of the source tables does; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(root, name) for name in names])
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{root.rstrip('/')}:{state[0]}:{state[1]}"


CURRENT_LOCATIONS_SQL = """
SELECT location_id, version, kind, name, state, postal, site, channel_id, channel_name, key_account
FROM locations WHERE upper(trim(is_current)) = 'Y'
"""


CLEAN_LOCATION_TEXT_SQL = """
WITH t AS (
  SELECT location_id, version, is_current, kind, name, city, state, postal, country, site, channel_id, channel_name,
         key_account, valid_from FROM locations),
c AS (
  SELECT regexp_replace(location_id, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS location_id, version,
         regexp_replace(is_current, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS is_current,
         regexp_replace(kind, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS kind,
         regexp_replace(name, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS name,
         regexp_replace(city, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS city,
         regexp_replace(state, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS state,
         regexp_replace(postal, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS postal,
         regexp_replace(country, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS country,
         regexp_replace(site, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS site,
         regexp_replace(channel_id, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS channel_id,
         regexp_replace(channel_name, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS channel_name,
         regexp_replace(key_account, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS key_account,
         valid_from FROM t)
SELECT CASE WHEN location_id = '' OR upper(location_id) = 'NULL' THEN NULL ELSE location_id END AS location_id, version,
       CASE WHEN is_current = '' OR upper(is_current) = 'NULL' THEN NULL ELSE is_current END AS is_current,
       CASE WHEN kind = '' OR upper(kind) = 'NULL' THEN NULL ELSE kind END AS kind,
       CASE WHEN name = '' OR upper(name) = 'NULL' THEN NULL ELSE name END AS name,
       CASE WHEN city = '' OR upper(city) = 'NULL' THEN NULL ELSE city END AS city,
       CASE WHEN state = '' OR upper(state) = 'NULL' THEN NULL ELSE state END AS state,
       CASE WHEN postal = '' OR upper(postal) = 'NULL' THEN NULL ELSE postal END AS postal,
       CASE WHEN country = '' OR upper(country) = 'NULL' THEN NULL ELSE country END AS country,
       CASE WHEN site = '' OR upper(site) = 'NULL' THEN NULL ELSE site END AS site,
       CASE WHEN channel_id = '' OR upper(channel_id) = 'NULL' THEN NULL ELSE channel_id END AS channel_id,
       CASE WHEN channel_name = '' OR upper(channel_name) = 'NULL' THEN NULL ELSE channel_name END AS channel_name,
       CASE WHEN key_account = '' OR upper(key_account) = 'NULL' THEN NULL ELSE key_account END AS key_account,
       valid_from
FROM c
"""

AFFIX_VEHICLE_COLUMNS_SQL = """
SELECT truck_type, description AS veh_description, max_weight AS veh_max_weight, inner_length AS veh_inner_length,
       inner_width AS veh_inner_width, inner_height AS veh_inner_height
FROM vehicles
"""
