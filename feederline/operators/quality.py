"""Data-quality operators: key cleaning, expectations, flags and filters."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feederline.functions.columns import days_from, non_blank, positive_rating


def clean_key(df: DataFrame, source: str, name: str) -> DataFrame:
    """Trim spaces from ``source`` into ``name`` and drop NULL or empty keys.

    The trimmed value is what is kept; tabs and case are left as they are.
    """
    return df.withColumn(name, F.trim(F.col(source))).filter(F.col(name).isNotNull() & (F.col(name) != ""))


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose text is NULL, empty or only spaces; values stay untrimmed."""
    return df.filter(non_blank(column))


def flag_quality(predicate: Column, valid: str = "VALID", invalid: str = "INVALID") -> Column:
    """Label a row valid or invalid; a NULL predicate counts as invalid."""
    return F.when(predicate, F.lit(valid)).otherwise(F.lit(invalid))


def expect_or_drop(df: DataFrame, rules: Mapping[str, str | Column],
                   observation: Observation | None = None) -> DataFrame:
    """Drop rows failing any named rule and count the failures per rule.

    ``rules`` maps a rule name to a predicate; a NULL predicate fails.  When
    ``observation`` is given, the number of rows failing each rule (and the
    number checked) is collected as a side metric of the same job, with no
    extra pass over the data.
    """
    preds = {name: (F.expr(p) if isinstance(p, str) else p) for name, p in rules.items()}
    if observation is not None:
        metrics = [F.count(F.lit(1)).alias("checked")]
        metrics += [F.count_if(~F.coalesce(p, F.lit(False))).alias(name) for name, p in preds.items()]
        df = df.observe(observation, *metrics)
    keep = F.lit(True)
    for p in preds.values():
        keep = keep & F.coalesce(p, F.lit(False))
    return df.filter(keep)


def filter_bounds(df: DataFrame, bounds: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Keep rows satisfying every ``column: (op, value)`` bound.

    ``op`` is one of ``>``, ``>=``, ``<``, ``<=``.  NULL fails; NaN compares
    greater than every number.
    """
    ops = {">": lambda c, v: c > v, ">=": lambda c, v: c >= v, "<": lambda c, v: c < v, "<=": lambda c, v: c <= v}
    keep = F.lit(True)
    for col, (op, value) in bounds.items():
        keep = keep & F.coalesce(ops[op](F.col(col), F.lit(value)), F.lit(False))
    return df.filter(keep)


def parse_positive(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Parse ``column`` to double into ``name`` and keep values > 0 (NaN out)."""
    name = name or column
    df = df.withColumn(name, F.col(column).try_cast("double"))
    return df.filter(positive_rating(name))


def filter_status(df: DataFrame, column: str, allowed: Sequence[str] = ("Planned", "Approved")) -> DataFrame:
    """Keep rows whose status is exactly one of ``allowed`` (case-sensitive)."""
    return df.filter(F.col(column).isin(*allowed))


def filter_future(df: DataFrame, column: str, as_of: _dt.date | str) -> DataFrame:
    """Keep dates strictly after ``as_of``; NULL fails."""
    return df.filter(F.col(column) > F.lit(as_of).cast("date"))


def filter_horizon(df: DataFrame, column: str, as_of: _dt.date | str, days: int = 730) -> DataFrame:
    """Keep dates at most ``days`` after ``as_of``; earlier dates all stay."""
    return df.filter(days_from(column, as_of) <= F.lit(days))
