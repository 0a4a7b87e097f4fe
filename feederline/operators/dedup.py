"""Newest row per key.

``latest_per_key`` ranks rows inside each key with ``row_number`` and keeps
rank 1.  Catalyst turns this into a partial window group limit that runs
before the shuffle, so every map task forwards at most one row per key: a
hot key holding a large share of the input costs no more shuffle or memory
than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank_in_key"


def descending(cols: Sequence[str | Column]) -> list[Column]:
    """Descending, NULLs-last sort keys (NaN sorts above every number)."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def newest_first(df: DataFrame, sequence: Sequence[str], keys: Sequence[str],
                 exclude: Sequence[str] = ()) -> list[Column]:
    """Ordering for "newest row": the sequence columns, then every other
    column of ``df`` in order, all descending with NULLs last.

    The trailing columns make the choice deterministic when two rows share
    the whole sequence (for example a same-day reload carrying the same load
    stamp); rows that tie on everything are interchangeable.
    """
    skip = set(sequence) | set(keys) | set(exclude)
    rest = [c for c in df.columns if c not in skip]
    return descending(list(sequence) + rest)


def newest_loads(df: DataFrame, keys: Sequence[str], sequence: Sequence[str]) -> DataFrame:
    """Keep the rows of each key that tie for the newest ``sequence``.

    Worth doing on raw rows before columns that are costly to compute break the ties.
    """
    w = Window.partitionBy(*keys).orderBy(*descending(sequence))
    return df.withColumn(_RANK, F.rank().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (one whole row per key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)
