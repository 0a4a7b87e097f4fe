"""Projects registered more than once under different ids, found by what their records say.

Record linkage by the model of Fellegi and Sunter: pairs of records are compared column by column, and the
columns' agreement is weighed by how often it occurs among pairs of the same project and among others.  Both
shares are estimated from the data by expectation-maximisation, without known pairs.

Only records on one circuit that also agree in part of the address are compared: either in all its letters,
or in the rating and in the digits up to one.  Two typing errors leave one of the two intact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederline.functions.columns import is_valid_number, non_blank, standardize_technology
from feederline.operators.similar_keys import comparable_key
from feederline.plans.projects import silver_installed

# Executors need no installed copy of this module: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAR = 5  # edits between two addresses from which their number doesn't matter
MISSING = -1
COMPARED = ["address", "rating", "technology", "cost"]


def _records(projects: DataFrame) -> DataFrame:
    number = F.when(is_valid_number("nameplate_rating_mw"), F.round("nameplate_rating_mw", 3))
    return projects.filter(non_blank("service_address")).select(
        "project_id", comparable_key("circuit_id").alias("circuit"), number.alias("rating"),
        F.upper(F.trim(F.regexp_replace("service_address", r"\s+", " "))).alias("address"),
        standardize_technology("project_type").alias("technology"), F.col("interconnection_cost").alias("cost"))


def _keys() -> Column:
    """What a record shares with every other record of its project: at least one of these."""
    digits, letters = F.regexp_replace("address", r"\D", ""), F.regexp_replace("address", r"[\d\s]", "")
    shortened = F.transform(F.sequence(F.lit(0), F.length(digits)), lambda place: F.concat(
        F.substring(digits, F.lit(1), place - 1), F.substring(digits, place + 1, F.length(digits))))
    by_digits = F.transform(F.array_distinct(shortened), lambda d: F.xxhash64(F.lit("digits"), "circuit", "rating", d))
    return F.array_append(by_digits, F.xxhash64(F.lit("letters"), "circuit", letters))


def compared_pairs(projects: DataFrame) -> DataFrame:
    """Pairs of records that may be the same project, and how much alike they are in each column.

    address: from ``FAR`` for equal ones, one less for each edit, down to 0; the others: 1 equal, 0 different,
    ``MISSING`` without a value.
    """
    keyed = _records(projects).withColumn("key", F.explode(_keys()))
    edits = F.levenshtein("a.address", "b.address", FAR - 1)
    same = [F.coalesce((F.col(f"a.{c}") == F.col(f"b.{c}")).cast("int"), F.lit(MISSING)).alias(c) for c in COMPARED[1:]]
    return (keyed.alias("a").join(keyed.alias("b"), F.expr("a.key = b.key AND a.project_id < b.project_id"))
            .select(F.col("a.project_id").alias("project_id"), F.col("b.project_id").alias("other_id"),
                    F.when(edits < 0, 0).otherwise(FAR - edits).alias("address"), *same)
            .distinct())


def match_probabilities(patterns: pd.DataFrame) -> pd.DataFrame:
    """Probability that pairs alike in the same way are the same project.

    ``patterns`` has one row per way to be alike with its number of ``pairs``.  The start takes close addresses
    for the same project.  More likeness never counts for less, and missing values count neither way.
    """
    pairs = patterns["pairs"].to_numpy(float)
    same = np.where(patterns["address"] >= FAR - 2, 0.9, 0.1)
    for _ in range(200):
        share = (same @ pairs) / pairs.sum()
        odds = np.full(len(patterns), np.log(share + 1e-12) - np.log(1 - share + 1e-12))
        for column in COMPARED:
            values = patterns[column].to_numpy()
            known = values != MISSING
            levels = np.unique(values[known])
            shares = [np.array([weight[values == level].sum() + 1 for level in levels]) / (weight[known].sum() + len(levels))
                      for weight in (same * pairs, (1 - same) * pairs)]
            for level, evidence in zip(levels, np.maximum.accumulate(np.log(shares[0] / shares[1]))):
                odds[values == level] += evidence
        same = 1 / (1 + np.exp(-odds))
    return patterns[COMPARED].assign(match_probability=same)


def same_projects(projects: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of ``projects`` that are the same with a probability of at least ``least``, ids aside.

    ``projects`` are current installed projects with different ids.  Those without an address are left out.
    """
    pairs = compared_pairs(projects)

    def weigh(patterns: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = pd.concat(patterns)
        if len(patterns):
            yield match_probabilities(patterns)

    # At most 6 * 3 * 3 * 3 patterns, whatever the number of pairs.
    weighed = (pairs.groupBy(*COMPARED).agg(F.count(F.lit(1)).alias("pairs")).coalesce(1)
               .mapInPandas(weigh, ", ".join(f"{c} int" for c in COMPARED) + ", match_probability double"))
    return (pairs.join(F.broadcast(weighed.filter(F.col("match_probability") >= least)), COMPARED)
            .select("project_id", "other_id", "match_probability"))


def duplicate_projects(spark: SparkSession, root: str) -> DataFrame:
    """Installed utility 2 projects registered under several ids, whose capacity counts more than once."""
    return same_projects(silver_installed(spark, root).filter(F.col("utility_id") == "2"))
