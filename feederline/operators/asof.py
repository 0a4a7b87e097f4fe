"""As-of join: the version of a key that was valid at a row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, valid_from: str) -> DataFrame:
    """``rows`` with the newest of ``versions`` whose ``valid_from`` is not after the row's ``time``.

    ``versions`` has one row per keys and ``valid_from``; its other columns are added to ``rows``, NULL where no
    version was valid yet or a key is NULL.  Every row stays, exactly once.

    The version is looked up once for each distinct key and time and then joined back by equality.  The window
    therefore holds a key's distinct times, not its rows, and the join can split a key that most rows have.
    """
    known = F.struct(*[c for c in versions.columns if c not in keys])
    asked = rows.select(*keys, F.col(time).alias("_at")).distinct().withColumn("_asked", F.lit(True))
    given = versions.select(*keys, F.col(valid_from).alias("_at"), known.alias("_version"))
    so_far = Window.partitionBy(*keys).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (asked.unionByName(given, allowMissingColumns=True)
             .withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
             .filter(F.col("_asked") & F.col("_version").isNotNull())
             .select(*keys, F.col("_at").alias(time), "_version.*"))
    return rows.join(found, [*keys, time], "left")
