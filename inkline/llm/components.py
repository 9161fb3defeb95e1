"""Connected components of a table of links, by joins and grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with directly or through others.

    ``links`` has two columns of ids without nulls. Nodes without links to others are not returned.
    Each step links every node's larger neighbours to its smallest one, and then its smaller ones. That turns
    every component into a star in about the logarithm of its longest path, and no step makes more links
    than it gets. Each one is written to the checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where(F.col("component") > F.col("node")).join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        parents = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(parents, "node")
        down = small.where(F.col("component") != F.col("least")).select(F.col("component").alias("node"), F.col("least").alias("component"))
        made = materialize(down.unionByName(parents.withColumnRenamed("least", "component")).distinct())
        # Stars: every node has one parent, and no parent has one.
        tops = made.select(F.col("component").alias("node")).distinct()
        if made.count() == made.select("node").distinct().count() and made.join(tops, "node", "left_semi").isEmpty():
            return made
        edges = made
