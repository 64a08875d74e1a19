"""Connected components of a table of links, found by repeated contraction.

Each round every node takes its smallest neighbour, or itself, as parent, and links are
redrawn between parents. Groups shrink to single nodes in a number of rounds that grows
with the logarithm of their size; a star ends after one. Each round's tables are written
to the shared folder, so lineage stays short and nothing passes through the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendhouse.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b); nodes of one group share a root."""
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
            "node", F.least("node", "least").alias("parent")), "link_parents")
        if roots is None:
            roots = parents.withColumnRenamed("parent", "root")
        else:
            moved = parents.select(F.col("node").alias("root"), "parent")
            roots = stored(roots.join(moved, "root", "left").select(
                "node", F.coalesce("parent", "root").alias("root")), "link_roots")
        links = stored(
            links.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
            .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
            .where("pa <> pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            "links")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
