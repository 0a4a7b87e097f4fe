"""Unions of conformed sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sources(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name of sources conformed to one schema."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def union_tagged(dfs_by_tag: Mapping[str, DataFrame], tag: str) -> DataFrame:
    """Union sources of different schemas, NULL-padded, tagged by their key."""
    out = None
    for value, df in dfs_by_tag.items():
        df = df.withColumn(tag, F.lit(value))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
