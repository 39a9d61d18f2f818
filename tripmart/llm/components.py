"""Connected components of a graph given as links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: columns node and component.

    ``links`` has the columns a and b.  Each round points every node to its
    smallest neighbour, follows the pointers to their ends and replaces nodes by
    those ends, which at least halves the nodes that still have links.
    """
    links = stored(links.select("a", "b").filter("a != b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        parents = stored(parents.select("node", F.least("node", "least").alias("parent")), "parents")
        parents = _ends(parents)
        labels = parents if labels is None else stored(_follow(labels, parents), "labels").unionByName(_new(parents, labels))
        ends = parents.select(F.col("node").alias("a"), F.col("parent").alias("end_a"))
        links = links.join(ends, "a").select("b", "end_a")
        ends = parents.select(F.col("node").alias("b"), F.col("parent").alias("end_b"))
        links = links.join(ends, "b").select(F.col("end_a").alias("a"), F.col("end_b").alias("b"))
        links = stored(links.filter("a != b").distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.select("node", F.col("parent").alias("component"))


def _follow(pointers: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace the parent of each node by the parent's own parent, if it has one."""
    onward = parents.select(F.col("node").alias("parent"), F.col("parent").alias("onward"))
    return pointers.join(onward, "parent", "left").select("node", F.coalesce("onward", "parent").alias("parent"))


def _new(parents: DataFrame, labels: DataFrame) -> DataFrame:
    return parents.join(labels.select("node"), "node", "left_anti")


def _ends(parents: DataFrame) -> DataFrame:
    """Follow the pointers, twice as far each time, until none leads further."""
    while True:
        further = stored(_follow(parents, parents), "parents")
        moved = further.withColumnRenamed("parent", "further").join(parents, "node").filter("further != parent")
        if moved.isEmpty():
            return parents
        parents = further
