"""Row-level comparison of two copies of a table, which may be stored in any order and hold repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PART = "__part"


def row_differences(expected: DataFrame, found: DataFrame, group: Sequence[str], parts: int = 4096) -> DataFrame:
    """Copies of rows that only one side has, counted per ``group`` of columns as ``lost`` and ``extra``.

    Rows are the same when all columns of ``expected`` are: NULL equals NULL, NaN equals NaN, text compares exactly.
    An altered row counts as one lost and one extra.  Equal tables give no rows.

    Both sides are first reduced to fingerprints that don't depend on row order, for each first column of
    ``group`` (a load stamp, for example) and each of ``parts`` parts of the rows by their hash.  Only rows of parts
    whose fingerprints differ are then compared one by one, so a few faults cost two scans and a small shuffle.
    With many faults most parts differ; rows are therefore compared by the 64-bit hash of all their columns
    within their group, and a shuffle never carries more of a row than its group and that hash.
    """
    columns, first = expected.columns, group[0]
    empty = [F.col(f"`{c}`").isNull() for c in columns]
    row = F.xxhash64(*[F.col(f"`{c}`") for c in columns], *empty)  # NULLs alone leave a hash as it is
    part = F.pmod(row, F.lit(parts)).cast("int")

    def fingerprints(rows: DataFrame, sign: int) -> DataFrame:
        halves = F.shiftrightunsigned("_row", 32), F.col("_row").bitwiseAND(F.lit(0xFFFFFFFF))
        return (rows.select(first, row.alias("_row"), part.alias(_PART)).groupBy(first, _PART)
                .agg(*[(sign * F.sum(half)).alias(name) for half, name in zip(halves, ("high", "low"))],
                     (sign * F.count(F.lit(1))).alias("rows")))

    found = found.select(*columns)
    differing = (fingerprints(expected, 1).unionByName(fingerprints(found, -1)).groupBy(first, _PART)
                 .agg(*[F.sum(name).alias(name) for name in ("high", "low", "rows")])
                 .filter("high <> 0 OR low <> 0 OR rows <> 0").select(F.col(first).alias("_first"), F.col(_PART).alias("_in")))

    def short(rows: DataFrame, side: int) -> DataFrame:
        return rows.select(*group, row.alias("_row"), part.alias(_PART), F.lit(side).alias("_side"))

    both = short(expected, 1).unionByName(short(found, -1))
    suspects = both.join(differing, both[first].eqNullSafe(differing["_first"]) & (both[_PART] == differing["_in"]),
                         "left_semi")
    surplus = suspects.groupBy(*group, "_row").agg(F.sum("_side").alias("_surplus"))
    return (surplus.filter("_surplus <> 0").groupBy(*group)
            .agg(F.sum(F.greatest("_surplus", F.lit(0))).alias("lost"),
                 F.sum(F.greatest(-F.col("_surplus"), F.lit(0))).alias("extra")))
