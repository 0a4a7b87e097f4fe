"""How many different circuits and projects were delivered in any period, from stored sketches.

A sketch of each delivery's ids is stored once.  Sketches merge without counting an id twice, so the count of any
period, a month or several years, reads one small row per delivery and no feed rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederline.operators.similar_keys import comparable_key
from feederline.sources.feeds import FEEDS, read_feed
from feederline.sources.storage import new_run_folder

PRECISION = 14  # 2**14 registers: a standard error of 0.8 %


def id_sketches(feeds: dict[str, DataFrame]) -> DataFrame:
    """(feed, ingestion_date, ids): a sketch of the ids of every delivery.

    Ids that differ only in case or white space at the ends count once, blank ones not at all.
    """
    parts = []
    for name, rows in feeds.items():
        key = comparable_key(FEEDS[name].id_column)
        parts.append(rows.groupBy("ingestion_date").agg(F.hll_sketch_agg(F.when(key != "", key), PRECISION).alias("ids"))
                     .select(F.lit(name).alias("feed"), "ingestion_date", "ids"))
    return reduce(DataFrame.unionByName, parts)


def distinct_ids(sketches: DataFrame, period: Column) -> DataFrame:
    """Approximate number of different ids per feed and ``period``, an expression over ``ingestion_date``."""
    return sketches.groupBy("feed", period.alias("period")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_ids"))


def distinct_ids_between(sketches: DataFrame, first: _dt.date | str, last: _dt.date | str) -> DataFrame:
    """Approximate number of different ids per feed in deliveries from ``first`` to ``last``, both included."""
    inside = F.col("ingestion_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return distinct_ids(sketches.filter(inside), F.lit(f"{first} to {last}"))


def distinct_ids_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Different circuits and projects delivered per feed and year, merged from stored delivery sketches."""
    path = new_run_folder(spark, "id-sketches")
    id_sketches({name: read_feed(spark, root, name) for name in FEEDS}).write.parquet(path)
    return distinct_ids(spark.read.parquet(path), F.year("ingestion_date"))
