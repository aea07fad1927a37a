"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfold.llm.common import store


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; the root is its component's smallest node.

    Every round points each node's neighbours at the smallest node known to it:
    first the larger neighbours, then the smaller ones (Kiveris and others,
    2014). The number of links never grows, a node with very many links is
    pre-aggregated to one minimum, and a few rounds suffice for long chains.
    Each round is written to the shared folder. Null ends and self-links are
    ignored.
    """
    links = store(links.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    state = _state(links)
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (
            links.select(F.col("b").alias("a"), F.col("a").alias("v"))
            .join(least, "a")
            .select(F.col("v").alias("a"), F.col("m").alias("b"))
            .distinct()
        )
        large = store(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").selectExpr("stack(2, a, m, b, m) AS (a, b)").filter("a != b").distinct()
        links = store(small, "links")
        before, state = state, _state(links)
        if before == state:
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
