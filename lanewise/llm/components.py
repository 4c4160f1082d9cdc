"""Connected groups of linked ids, found without gathering a group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.scratch import stored


def connected(links: DataFrame) -> DataFrame:
    """The smallest id of each linked id's group, as (id, root), from links (a, b).

    Each round every id takes the smallest root among its neighbours and then
    its root's own root, so the rounds grow with the logarithm of a group's
    width.  Ids without links don't appear.
    """
    links = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(links.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("id"), F.least("a", "b").alias("root")), "roots")
    while True:
        near = links.join(roots, links.b == roots.id).groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "id").select("id", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("id").alias("root"), F.col("root").alias("top"))
        moved = stored(lower.join(above, "root").select("id", "old", F.least("root", "top").alias("root")), "roots")
        if moved.where("root < old").isEmpty():
            return roots
        roots = moved.select("id", "root")
