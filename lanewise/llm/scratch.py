"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from lanewise.session import shared_dir


def scratch_path(spark, name: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that no other run uses."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    Later steps then start from files that every executor reaches, so nothing
    before them runs again when an executor is lost.  The files stay until the
    folder is cleaned, as results may be read long after this call.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
