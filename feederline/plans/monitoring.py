"""Feed monitoring: value profiles and repeated keys or rows per delivery.

Each profile is one pass over a feed: a wide aggregate per delivery whose
partial aggregation runs map-side, unpivoted to one row per column at the
end.  Exact duplicate detection counts distinct whole rows, which Spark
plans as an aggregate on (delivery, row) first, so a heavily repeated row
is combined inside each map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feederline.operators.compare import row_differences
from feederline.sources.feeds import FEEDS, read_feed

STAMPS = ("ingestion_timestamp", "ingestion_date")


def null_profile_df(feed: DataFrame, name: str) -> DataFrame:
    """Per column and delivery date: rows, NULLs, empty, blank and padded texts."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    columns = [f for f in feed.schema.fields if f.name not in STAMPS]
    for i, f in enumerate(columns):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, StringType):
            trimmed = F.trim(c)
            aggs += [F.count_if(c == "").alias(f"e{i}"),
                     F.count_if((c != "") & (trimmed == "")).alias(f"b{i}"),
                     F.count_if((c.startswith(" ") | c.endswith(" ")) & (trimmed != "")).alias(f"p{i}")]
    wide = feed.groupBy("ingestion_date").agg(*aggs)
    parts = []
    for i, f in enumerate(columns):
        text = isinstance(f.dataType, StringType)
        zero = "CAST(0 AS BIGINT)"
        parts.append(f"'{f.name}', n{i}, " + (f"e{i}, b{i}, p{i}" if text else f"{zero}, {zero}, {zero}"))
    return wide.selectExpr(
        f"'{name}' AS feed", "ingestion_date", "__rows AS rows",
        f"stack({len(parts)}, {', '.join(parts)}) AS (column, nulls, empties, blanks, padded)"
    ).select("feed", "column", "ingestion_date", "rows", "nulls", "empties", "blanks", "padded")


def feed_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL, empty, blank and padded values per feed column and delivery date."""
    out = None
    for name in FEEDS:
        part = null_profile_df(read_feed(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def _whole_row(feed: DataFrame) -> F.Column:
    return F.struct(*[F.col(c) for c in feed.columns])


def _feed_key(name: str) -> F.Column:
    f = FEEDS[name]
    if name == "u1_circuit_segments":
        return F.concat(F.trim(f.id_column), F.lit("|"), F.col("NYHCPV_csv_NSECTION"))
    if f.data_type == "circuits":
        return F.trim(f.id_column)
    return F.col(f.id_column)


def duplicate_feed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys occurring more than once within one delivery, and how many are exact copies."""
    out = None
    for name in FEEDS:
        feed = read_feed(spark, root, name)
        rows = feed.select("ingestion_timestamp", _feed_key(name).alias("key_value"), _whole_row(feed).alias("row"))
        part = (rows.filter(F.col("key_value").isNotNull())
                .groupBy("ingestion_timestamp", "key_value")
                .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("row").alias("_distinct"))
                .filter(F.col("occurrences") >= 2)
                .select(F.lit(name).alias("feed"), "ingestion_timestamp", "key_value", "occurrences",
                        (F.col("occurrences") - F.col("_distinct")).alias("exact_copies")))
        out = part if out is None else out.unionByName(part)
    return out


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries containing rows equal in every column (NULL equals NULL, NaN equals NaN)."""
    out = None
    for name in FEEDS:
        feed = read_feed(spark, root, name)
        part = (feed.groupBy("ingestion_timestamp")
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(_whole_row(feed)).alias("distinct_rows"))
                .withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
                .filter(F.col("extra_copies") > 0)
                .select(F.lit(name).alias("feed"), "ingestion_timestamp", "rows", "distinct_rows", "extra_copies"))
        out = part if out is None else out.unionByName(part)
    return out


def load_differences(delivered: dict[str, DataFrame], stored: dict[str, DataFrame]) -> DataFrame:
    """Rows lost, doubled or altered between deliveries and the raw tables they were stored in.

    Both map feed names to tables.  One row per feed, load stamp and id with a difference: ``lost`` copies of rows
    that only the deliveries have, and ``extra`` copies that only the stored table has.
    """
    parts = []
    for name, rows in delivered.items():
        found = row_differences(rows, stored[name], ["ingestion_timestamp", FEEDS[name].id_column])
        parts.append(found.select(F.lit(name).alias("feed"), "ingestion_timestamp",
                                  F.col(FEEDS[name].id_column).alias("id"), "lost", "extra"))
    return reduce(DataFrame.unionByName, parts)
