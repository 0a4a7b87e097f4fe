"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederline.llm.stored import stored


def _state(links: DataFrame) -> tuple[DataFrame, tuple]:
    links = stored(links, "components")
    total = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return links, tuple(total)


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` that is not its component's smallest node.

    Both steps attach neighbours to the smallest node seen, so a group of any size ends as a star
    around its smallest member after a few steps; minima are combined before each shuffle. Links
    with a null end or from a node to itself have no effect.
    """
    ends = [F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")]
    links, state = _state(links.where("a <> b").select(*ends).distinct())
    while state[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where("root <> least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .unionByName(least.withColumnRenamed("least", "root")).distinct())
        links, after = _state(small)
        if after == state:
            break
        state = after
    return links
