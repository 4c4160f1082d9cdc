"""Writing reporting tables.

Plain Parquet has no transactions, so a table is published as versions: each
run writes a complete new version folder, and only after that write has
committed does it add a one-row commit record naming the version.  Readers
take the newest committed version, so a failed or half-written run never
replaces the rows readers see, and a rerun simply adds a newer version.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.session import path_exists


COMMIT = "version string, path string, schema string, source string"


def publish_table(df: DataFrame, location: str, schema: StructType | None = None,
                  partition_by: list[str] | None = None, source: str | None = None,
                  observed: tuple[Observation, list[Column]] | None = None) -> DataFrame:
    """Replace the rows of the table at ``location`` with ``df``.

    When ``schema`` is given, a column it names that ``df`` lacks fails the
    call before anything is written; ``df`` is then projected and cast to it
    by name (``DataFrame.to``).  ``source`` says what the rows were made from
    (see :func:`published_from`).  ``observed`` has aggregates to gather from
    the rows as they are written.
    Returns the published rows, read back from the new version.
    """
    spark = df.sparkSession
    if schema is not None:
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"columns missing for the table at {location}: {missing}")
        df = df.to(schema)
    version = f"{time.time_ns():020d}"
    path = f"{location}/data/v={version}"
    if partition_by or observed is not None:
        # Let adaptive execution size the files of each table partition: it
        # merges small shuffle partitions and splits large ones.  Other tables
        # are written where their rows were made, which saves moving them all.
        df = df.hint("rebalance", *(partition_by or []))
    if observed is not None:
        # Above the rebalance, so that a task that runs again counts once.
        df = df.observe(observed[0], *observed[1])
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit = spark.createDataFrame([(version, path, df.schema.json(), source)], COMMIT)
    commit.coalesce(1).write.mode("errorifexists").parquet(f"{location}/commits/v={version}")
    return spark.read.schema(df.schema).parquet(path)


def published_from(spark: SparkSession, location: str, source: str | None = None) -> DataFrame | None:
    """The newest committed version of a table, or the newest one made from ``source``; None if there is none.

    A version without rows has no file to take its columns from, so they come
    from the commit record.
    """
    if not path_exists(spark, f"{location}/commits"):
        return None
    commits = spark.read.schema(COMMIT).parquet(f"{location}/commits")
    if source is not None:
        commits = commits.where(F.col("source") == source)
    latest = commits.agg(F.max(F.struct("version", "path", "schema")).alias("c")).first()["c"]
    if latest is None:
        return None
    reader = spark.read if latest["schema"] is None else spark.read.schema(StructType.fromJson(json.loads(latest["schema"])))
    return reader.parquet(latest["path"])


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """The newest committed version of a published table."""
    table = published_from(spark, location)
    if table is None:
        raise FileNotFoundError(f"no committed version under {location}")
    return table


def snapshot_stage(df: DataFrame, location: str) -> tuple[DataFrame, int, dict[str, int]]:
    """Save an intermediate result for audit, in place of an earlier one.

    Returns the saved table, from which a long plan can go on, its number of
    rows, and each column's number of NULLs.  Both are counted while the rows
    are written, without a second scan.
    """
    counts = Observation()
    nulls = [F.count_if(df[f"`{name}`"].isNull()).alias(f"nulls_{i}") for i, name in enumerate(df.columns)]
    table = publish_table(df, location, observed=(counts, [F.count("*").alias("rows"), *nulls]))
    found = counts.get
    return table, found["rows"], {name: found[f"nulls_{i}"] for i, name in enumerate(df.columns)}
