"""Mixing sources to target weights by Poisson replication.

A document of a source whose target share is ``r`` times its present share is repeated a Poisson
distributed number of times with mean ``r * epochs``. The number is the inverse distribution at a
uniform value hashed from the document, so a rerun, another partitioning or a lost executor gives
the same copies, and every document is decided on alone. The copies are then shuffled globally.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this many sources their table is broadcast; beyond it Spark picks the join.
BROADCAST_SOURCES = 10_000


# Below this mean the distribution is tabled from 0.
TABLED_MEAN = 400.0


def poisson_start(mean: Column) -> Column:
    """The smallest number that a Poisson variable takes with a chance that a double near 1 can tell."""
    return F.when(mean > TABLED_MEAN, F.floor(mean - 12 * F.sqrt(mean) - 24)).otherwise(F.lit(0)).cast("int")


def poisson_steps(mean: Column) -> Column:
    """The distribution function of a Poisson variable from ``poisson_start`` on, number by number, as an array.

    It ends where the remaining chance is below what a double near 1 can tell apart, so its length grows
    with the root of the mean only.
    """
    least = poisson_start(mean)
    top = F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int")
    n = least.cast("double")
    # Stirling's series for the logarithm of the factorial, exact to a double for the numbers used here
    log_factorial = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n * n * n)
    log_chance = F.when(least > 0, n * F.log(mean) - mean - log_factorial).otherwise(-mean)
    start = F.struct(log_chance.alias("log"), F.array(F.exp(log_chance)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(mean / k)
        return F.struct(log.alias("log"), F.concat(
            state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log))).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(least + 1, top), start, add, lambda s: s["steps"])).otherwise(
        F.array(F.lit(1.0)))


def poisson_number(start: Column, steps: Column, chance: Column) -> Column:
    """The Poisson variable whose distribution function first reaches ``chance``."""
    return start + F.size(F.filter(steps, lambda step: step < chance))


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.5,
                 epochs: float = 1.0, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """``(source, chars, rate)``: the mean number of copies of a document of each source.

    ``weights`` are target shares of the text in the result; a source without one is left out. By
    default a source's weight is its size to the power ``exponent``, which evens out large and small
    sources. A null source is a source of its own and takes the default weight, or none.
    """
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_column), F.lit(0)) + 1.0).alias("chars"))
    weight = F.pow("chars", F.lit(exponent))
    if weights is not None:
        weight = F.coalesce(*[F.when(F.col("source") == name, F.lit(float(w))) for name, w in weights.items()],
                            F.lit(0.0))
    weighed = sizes.withColumn("weight", weight)
    chars, weights_sum = weighed.agg(F.sum("chars"), F.sum("weight")).first()
    rate = F.when(F.col("weight") > 0, F.lit(epochs * (chars or 0) / (weights_sum or 1)) * F.col("weight")
                  / F.col("chars")).otherwise(0.0)
    return weighed.select("source", "chars", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.5,
                epochs: float = 1.0, seed: int = 0, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", copy_column: str = "copy") -> DataFrame:
    """All columns of ``docs`` once per copy, in globally shuffled order, with the copy's number from 0.

    ``source_rates`` says what the weights mean. Equal rows get equal numbers of copies. Null or empty
    texts take part like others, with a size of one character. An input column named ``copy_column``
    is replaced; an empty table gives an empty result.
    """
    rates = source_rates(docs, weights, exponent, epochs, source_column, text_column)
    steps = rates.select(F.col("source").alias("_mix_source"), poisson_start(F.col("rate")).alias("_mix_start"),
                         poisson_steps(F.col("rate")).alias("_mix_steps"))
    if docs.select(source_column).distinct().limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    # 53 hashed bits as a uniform value between 0 and 1, neither included
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column, text_column), 11) + 0.5) / float(1 << 53)
    joined = docs.join(steps, docs[source_column].eqNullSafe(steps["_mix_source"])).withColumn("_mix_chance", chance)
    times = poisson_number(F.col("_mix_start"), F.col("_mix_steps"), F.col("_mix_chance"))
    copies = joined.withColumn("_mix_times", times).where("_mix_times > 0").withColumn(
        copy_column, F.explode(F.expr("sequence(0, _mix_times - 1)"))).select(
        *[c for c in docs.columns if c != copy_column], copy_column)
    order = F.xxhash64(F.lit(seed + 1), id_column, text_column, copy_column)
    return copies.repartition(order).sortWithinPartitions(order)
