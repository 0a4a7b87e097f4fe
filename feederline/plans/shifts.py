"""Deliveries whose numbers are distributed unlike all earlier ones, such as a feed sent in another unit.

Every delivery is summed up once, in a quantile sketch per column.  Sketches are small, can be stored beside the
tables and merged, so a new delivery is compared with all earlier ones without reading these again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from feederline.sources.feeds import FEEDS, read_feed

SKETCH_SIZE = 1000  # ranks are within about 0.4 %
STEPS = 400


def delivery_sketches(rows: DataFrame, feed: str) -> DataFrame:
    """(feed, column, ingestion_date, sketch): the values of every double column and delivery; NaN is no value."""
    columns = [f.name for f in rows.schema.fields if isinstance(f.dataType, DoubleType)]
    sketches = [F.kll_sketch_agg_double(F.when(~F.isnan(c), F.col(c)), SKETCH_SIZE).alias(c) for c in columns]
    return rows.groupBy("ingestion_date").agg(*sketches).unpivot("ingestion_date", columns, "column", "sketch").select(
        F.lit(feed).alias("feed"), "column", "ingestion_date", "sketch")


def _count(sketch: str) -> Column:
    return F.coalesce(F.kll_sketch_get_n_double(sketch), F.lit(0))


def _laid_out(sketch: str, weight: int) -> Column:
    """The values at ``STEPS`` evenly spaced ranks, each with ``weight``."""
    ranks = F.array(*[F.lit(step / STEPS) for step in range(1, STEPS + 1)])
    return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks),
                       lambda value: F.struct(value.alias("value"), F.lit(weight).alias("weight")))


def distribution_shifts(sketches: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Each delivery's values against those of all earlier deliveries of the same feed and column.

    shift is the greatest difference between the two sides' shares of values up to any number, within 0.02.  It counts
    as shifted above ``threshold``, unless so few values may differ that much by chance.  Without values on either
    side both are NULL.
    """
    earlier = Window.partitionBy("feed", "column").orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, -1)
    both = (sketches.withColumn("earlier", F.kll_merge_agg_double("sketch").over(earlier))
            .withColumn("value_count", _count("sketch")).withColumn("earlier_count", _count("earlier")))
    comparable = (F.col("value_count") > 0) & (F.col("earlier_count") > 0)
    middle = F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))

    # Each side is laid out as STEPS values of equal weight; a running sum over both, one side counting
    # down, is the difference of their shares at every value.  Equal values are added up together.
    values = F.concat(_laid_out("sketch", 1), _laid_out("earlier", -1))
    key = ["feed", "column", "ingestion_date", "value_count", "earlier_count", "median"]
    laid_out = both.withColumn("median", middle).select(*key, F.explode_outer(F.when(comparable, values)).alias("at"))
    up_to = Window.partitionBy(*key).orderBy("at.value")
    shifts = laid_out.withColumn("apart", F.abs(F.sum("at.weight").over(up_to)) / STEPS).groupBy(*key).agg(
        F.max("apart").alias("shift"))
    chance = 2 * F.sqrt(1 / F.col("value_count") + 1 / F.col("earlier_count"))
    return shifts.withColumn("shifted", F.when(comparable, (F.col("shift") > threshold) & (F.col("shift") > chance)))


def delivery_shifts(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    """Every feed's deliveries, column by column, flagged where their numbers are unlike all earlier ones."""
    sketches = [delivery_sketches(read_feed(spark, root, name), name) for name in FEEDS]
    return distribution_shifts(reduce(DataFrame.unionByName, sketches), threshold)
