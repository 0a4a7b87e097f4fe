"""Lazily built layers shared by the analytics jobs.

``Layers`` reads the six feed tables under a root once and exposes the
silver, current and gold DataFrames built from them, so one job that needs
several layers builds each plan once and Spark can reuse shared stages.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederline.plans.circuits import current_circuits_df, silver_circuits_df
from feederline.plans.gold import gold_circuit_der_df, gold_circuit_df
from feederline.plans.projects import silver_installed_df, silver_planned_df
from feederline.sources.feeds import read_feed


class Layers:
    """Feed tables under ``root`` and the datasets derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name)

    @cached_property
    def silver_circuits(self) -> DataFrame:
        return silver_circuits_df(self.feed("u1_circuit_segments"), self.feed("u2_circuits"))

    @cached_property
    def current_circuits(self) -> DataFrame:
        return current_circuits_df(self.silver_circuits)

    @cached_property
    def installed(self) -> DataFrame:
        return silver_installed_df(self.feed("u1_installed_der"), self.feed("u2_installed_der"))

    @cached_property
    def planned(self) -> DataFrame:
        return silver_planned_df(self.feed("u1_planned_der"), self.feed("u2_planned_der"))

    @cached_property
    def gold_circuit(self) -> DataFrame:
        return gold_circuit_df(self.current_circuits, self.installed, self.planned)

    @cached_property
    def gold_circuit_der(self) -> DataFrame:
        return gold_circuit_der_df(self.installed, self.planned)

    def projects_by_kind(self, columns: list[str]) -> DataFrame:
        """Current installed and planned projects with a ``kind`` column."""
        return (self.installed.select(F.lit("installed").alias("kind"), *columns)
                .unionByName(self.planned.select(F.lit("planned").alias("kind"), *columns)))
