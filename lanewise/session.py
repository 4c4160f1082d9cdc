"""Session settings the library reads.

The library never creates folders of its own choosing: shared output goes
under the cluster's checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach.  Callers that run locally, such as tests, set it first.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Session settings that suit these jobs at any scale: adaptive execution
# re-plans joins from runtime sizes, coalesces small shuffle partitions and
# splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When that is unset, the checkpoint folder of the Spark context is used.  A
    local session may do without both: its one machine keeps everything in the
    warehouse folder (``spark.sql.warehouse.dir``).
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = spark.conf.get("spark.sql.warehouse.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the configured shared folder the RDD checkpoint folder as well."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_location(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Location of a published table: ``<warehouse>/<name>``.

    The warehouse is ``lanewise.warehouse.dir`` when set, else a ``tables``
    folder under the shared checkpoint folder.  Tables that accumulate state
    across runs (streams, appended maps) pass their ``source`` folder, which
    gives each source its own table, so two data sets never mix.
    """
    base = spark.conf.get("lanewise.warehouse.dir", None) or f"{shared_dir(spark)}/tables"
    path = f"{base.rstrip('/')}/{name}"
    if source is not None:
        path += "/source=" + hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path``.  Any failure other than a
    missing path is raised, so a storage error never looks like an empty table."""
    try:
        spark.read.schema("_ int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
