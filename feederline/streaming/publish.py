"""One-shot publication of the circuit tables into a store.

Where the refresh works delivery date by delivery date, ``publish_circuits``
treats all feed rows as one load, as the silver circuit job defines it:

1. silver circuits over every delivery, stored (replacing any previous
   version) with the number of rows each expectation dropped;
2. the silver rows upserted into the keyed current circuits; applying the
   same rows again is a no-op, so a retried run changes nothing;
3. the published circuit table recomputed from the current circuits and
   the current projects' pre-aggregated counts, upserted by key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession

from feederline.plans.circuits import CIRCUIT_COLUMNS, CIRCUIT_EXPECTATIONS, silver_circuits_df
from feederline.plans.gold import GOLD_CIRCUIT_COLUMNS, count_children, gold_circuit_from_counts
from feederline.plans.projects import silver_installed_df, silver_planned_df
from feederline.sources.feeds import read_feed
from feederline.sources.storage import list_dirs, materialize, new_run_folder
from feederline.streaming.layout import StoreLayout
from feederline.streaming.refresh import current_circuit_store, gold_circuit_store


PUBLISHED_CURRENT, PUBLISHED_GOLD = "circuits_current_one_shot", "circuit_one_shot"


def _next_version(spark: SparkSession, path: str) -> int:
    return 1 + max((int(name[2:]) for name in list_dirs(spark, path) if name.startswith("v=")), default=0)


def publish_silver_circuits(spark: SparkSession, root: str, layout: StoreLayout,
                            now: _dt.datetime | None = None) -> str:
    """Store silver circuits of all deliveries as a new version; returns its path.

    The drop counts carry the same version.  A run that fails in between
    leaves a version without counts, which the next run replaces by its own.
    """
    version = _next_version(spark, layout.silver("circuits_one_shot"))
    path = f"{layout.silver('circuits_one_shot')}/v={version:012d}"
    observed = Observation(f"silver_circuits_{version}")
    materialize(silver_circuits_df(read_feed(spark, root, "u1_circuit_segments"), read_feed(spark, root, "u2_circuits"),
                                   now, observed), path)
    metrics = observed.get
    drops = [(rule, int(metrics[rule]), int(metrics["checked"])) for rule in CIRCUIT_EXPECTATIONS]
    materialize(spark.createDataFrame(drops, "rule string, failed long, checked long"),
                f"{layout.silver('circuits_one_shot_drop_counts')}/v={version:012d}")
    return path


def publish_circuits(spark: SparkSession, root: str, layout: StoreLayout, now: _dt.datetime | None = None):
    """Silver, current and published circuits of all deliveries; returns the two stores."""
    silver = spark.read.parquet(publish_silver_circuits(spark, root, layout, now)).select(*CIRCUIT_COLUMNS)
    current = current_circuit_store(spark, layout, PUBLISHED_CURRENT)
    current.merge(silver)
    installed = silver_installed_df(read_feed(spark, root, "u1_installed_der"), read_feed(spark, root, "u2_installed_der"))
    planned = silver_planned_df(read_feed(spark, root, "u1_planned_der"), read_feed(spark, root, "u2_planned_der"))
    counts = [count_children(installed, "installed_der_count"), count_children(planned, "planned_der_count")]
    gold = gold_circuit_store(spark, layout, PUBLISHED_GOLD)
    gold.merge(gold_circuit_from_counts(current.read(), *counts, now))
    return current, gold


def silver_circuits_stored(spark: SparkSession, root: str) -> DataFrame:
    """Silver circuits stored in a fresh store, with expectation drop counts beside them."""
    layout = StoreLayout(new_run_folder(spark, "silver-circuits"))
    return spark.read.parquet(publish_silver_circuits(spark, root, layout)).select(*CIRCUIT_COLUMNS)


def current_circuits_stored(spark: SparkSession, root: str) -> DataFrame:
    """Current circuits kept in a keyed store."""
    layout = StoreLayout(new_run_folder(spark, "current-circuits"))
    silver = spark.read.parquet(publish_silver_circuits(spark, root, layout)).select(*CIRCUIT_COLUMNS)
    store = current_circuit_store(spark, layout, PUBLISHED_CURRENT)
    store.merge(silver)
    return store.read().select(*CIRCUIT_COLUMNS)


def gold_circuit_stored(spark: SparkSession, root: str) -> DataFrame:
    """The published circuit table, upserted into a fresh store from current silver."""
    _, gold = publish_circuits(spark, root, StoreLayout(new_run_folder(spark, "gold-circuit")))
    return gold.read().select(*GOLD_CIRCUIT_COLUMNS)
