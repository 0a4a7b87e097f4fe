"""General aggregates over any table with the named columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their count."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct combinations of ``columns``."""
    return df.select(*columns).distinct()


def capacity_by_group(df: DataFrame, group: Sequence[str], capacity: str) -> DataFrame:
    """Total, mean and count of ``capacity`` per group (NULL capacities ignored by sum and mean)."""
    return df.groupBy(*group).agg(F.sum(capacity).alias("total_capacity"), F.avg(capacity).alias("mean_capacity"),
                                  F.count(F.lit(1)).alias("group_rows"))


def segment_load_profile(segments: DataFrame, circuit: str = "circuit_id", voltage: str = "voltage_kv",
                         length: str = "length_km", capacity: str = "capacity_mva", load: str = "load_mva"
                         ) -> DataFrame:
    """Per circuit, from measures delivered as text: mean voltage, total length and
    capacity, mean load and the number of segment rows."""
    num = {c: F.col(c).try_cast("double") for c in (voltage, length, capacity, load)}
    return segments.groupBy(circuit).agg(
        F.avg(num[voltage]).alias("avg_voltage_kv"), F.sum(num[length]).alias("total_length_km"),
        F.sum(num[capacity]).alias("total_capacity_mva"), F.avg(num[load]).alias("avg_load_mva"),
        F.count(F.lit(1)).alias("segment_count"))


def utilization_percent(profile: DataFrame, load: str = "avg_load_mva", capacity: str = "total_capacity_mva"
                        ) -> DataFrame:
    """Mean load over total capacity in percent; NULL when the capacity is zero or unknown."""
    return profile.withColumn("utilization_pct", F.try_divide(F.col(load), F.col(capacity)) * F.lit(100.0))
