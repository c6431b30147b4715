"""Connected components of a graph that only ever lives in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.common import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable.  Alternates the large-star
    and small-star steps of Kiveris et al.: each moves links towards the
    smallest neighbour, so the number of links never grows and long chains
    shrink by a factor in each turn.  Links are written to the shared folder
    after every turn.  Links with a null end and links of a node to itself
    have no effect; a node that has only those does not appear.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    before = _signature(edges)
    while before[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.min("other").alias("least")).select(
            "node", F.least("node", "least").alias("least")
        )
        large = (
            both.join(least, "node")
            .where("other > node")
            .select(F.col("other").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high")
        edges = stored(
            small.where("low <> least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionAll(lowest.select("high", F.col("least").alias("low")))
            .distinct(),
            "links",
        )
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
