"""Queue-order admission of planned projects against circuit hosting capacity.

Admission is a first-fit pass: projects are taken in queue order and each
is admitted when its rating fits what is left, which then shrinks.  Every
decision depends on the circuit's earlier ones, yet no task has to hold or
even visit all projects of a large circuit:

* one range sort over all circuits puts the projects in queue order, a large
  circuit spread over several parts.  Numbers and sums along a queue are
  taken within parts and carried over from part to part by their totals;
* where a circuit has room for all its projects, the running sum says what
  is left;
* the other circuits are settled in rounds.  A round passes over the next
  stretch of each queue, in order, with one running total.  As what is left
  only shrinks, all later projects larger than it are turned away at once,
  so few remain for the next round.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederline.functions.columns import is_valid_number, positive_rating
from feederline.plans.layers import Layers
from feederline.sources.storage import materialize, new_run_folder

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CIRCUIT = ["utility_id", "circuit_id"]
ADMITTED_SCHEMA = "utility_id string, circuit_id string, queue_order long, remaining double"

# Projects of one circuit that a round visits, give or take one part of the sorted queue.
STRETCH = 1_000_000


def admit_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Admitted projects, with what remains after each, of rows sorted by (utility, circuit, queue order).

    ``remaining`` is what the circuit has left before its first row.
    """
    key, remaining, last = None, 0.0, 0
    for pdf in batches:
        if pdf.empty:
            continue
        utilities = pdf["utility_id"].to_numpy(dtype=object)
        circuits = pdf["circuit_id"].to_numpy(dtype=object)
        order = pdf["queue_order"].to_numpy()
        ratings = pdf["nameplate_rating_mw"].to_numpy(dtype="float64")
        before = pdf["remaining"].to_numpy(dtype="float64")
        admitted = np.zeros(len(pdf), dtype=bool)
        after = np.empty(len(pdf), dtype="float64")
        for j in range(len(pdf)):
            row_key = (utilities[j], circuits[j])
            if row_key != key:
                if key is not None and row_key < key:
                    raise RuntimeError(f"circuit {row_key} arrived after {key}; rows are not in queue order")
                key, remaining, last = row_key, float(before[j]), 0
            if order[j] <= last:
                raise RuntimeError(f"projects of circuit {key} did not arrive in queue order")
            last = order[j]
            if ratings[j] <= remaining:
                remaining -= ratings[j]
                admitted[j] = True
            after[j] = remaining
        out = pdf[["utility_id", "circuit_id", "queue_order"]].assign(remaining=after)
        yield out[admitted]


def _carried(rows: DataFrame, carry, **totals: Column) -> DataFrame:
    """One row per circuit and part: each total over the circuit's earlier parts, null in the first.

    ``carry`` is the function, such as ``sum``, that combines the totals of parts.
    """
    earlier = Window.partitionBy(*CIRCUIT).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(*CIRCUIT, "part").agg(*[total.alias(name) for name, total in totals.items()]).select(
        *CIRCUIT, "part", *[carry(name).over(earlier).alias(name) for name in totals])


def queue_in_order(current: DataFrame, planned: DataFrame, folder: str, parts: int | None = None) -> DataFrame:
    """Projects of circuits with capacity, stored with their ``queue_order`` and ``part`` of the sorted queue.

    ``asked`` is the capacity asked for up to the project.
    """
    circuits = (current.filter(is_valid_number("max_hosting_capacity_mw") & (F.col("max_hosting_capacity_mw") > 0))
                .select(*CIRCUIT, F.col("max_hosting_capacity_mw").alias("capacity")))
    projects = (planned.filter(positive_rating("nameplate_rating_mw"))
                .select(*CIRCUIT, "project_id", "nameplate_rating_mw", "queue_position", "planned_installation_date"))
    order = [*map(F.col, CIRCUIT), F.col("queue_position").asc_nulls_last(),
             F.col("planned_installation_date").asc_nulls_last(), F.col("project_id").asc()]
    queued = projects.join(circuits, CIRCUIT)
    ranges = queued.repartitionByRange(*order) if parts is None else queued.repartitionByRange(parts, *order)
    materialize(ranges.sortWithinPartitions(*order).select(
        *CIRCUIT, "project_id", "nameplate_rating_mw", "capacity", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("place")), f"{folder}/sorted")
    rows = current.sparkSession.read.parquet(f"{folder}/sorted")
    so_far = Window.partitionBy(*CIRCUIT, "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    before = _carried(rows, F.sum, number=F.count(F.lit(1)), sum_before=F.sum("nameplate_rating_mw"))
    numbered = rows.withColumn("row", F.row_number().over(so_far)).withColumn(
        "asked", F.sum("nameplate_rating_mw").over(so_far)).join(before, [*CIRCUIT, "part"])
    materialize(numbered.select(
        *CIRCUIT, "project_id", "nameplate_rating_mw", "capacity", "part",
        (F.col("row") + F.coalesce("number", F.lit(0))).alias("queue_order"),
        (F.col("asked") + F.coalesce("sum_before", F.lit(0.0))).alias("asked")), f"{folder}/queue")
    return current.sparkSession.read.parquet(f"{folder}/queue")


def split_by_headroom(queue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Projects of circuits with room for all of them, and those of the other circuits.

    A circuit whose projects fill it almost exactly is among the others, so rounding decides nothing here.
    """
    contested = queue.groupBy(*CIRCUIT).agg(F.max("asked").alias("asked"), F.first("capacity").alias("capacity")).filter(
        ~(F.col("asked") <= F.col("capacity") * (1 - 1e-9))).select(*CIRCUIT)
    return queue.join(contested, CIRCUIT, "left_anti"), queue.join(contested, CIRCUIT, "left_semi")


def admit_in_rounds(contested: DataFrame, folder: str, stretch: int = STRETCH) -> DataFrame:
    """Admitted projects of ``contested`` with what remains after each."""
    spark = contested.sparkSession
    waiting = contested.select(*CIRCUIT, "part", "queue_order", "nameplate_rating_mw", F.col("capacity").alias("remaining"))
    done = 0
    while True:
        turns = _carried(waiting, F.sum, number=F.count(F.lit(1))).select(
            *CIRCUIT, "part", (F.coalesce("number", F.lit(0)) < stretch).alias("now"))
        materialize(waiting.join(turns, [*CIRCUIT, "part"]), f"{folder}/waiting-{done}")
        stored = spark.read.parquet(f"{folder}/waiting-{done}")
        visited = stored.filter("now").select(*waiting.columns)
        materialize(visited.repartition(*CIRCUIT).sortWithinPartitions(*CIRCUIT, "queue_order")
                    .mapInPandas(admit_in_order, ADMITTED_SCHEMA), f"{folder}/admitted/round={done}")
        left = spark.read.schema(ADMITTED_SCHEMA).parquet(f"{folder}/admitted/round={done}").groupBy(*CIRCUIT).agg(
            F.min("remaining").alias("left"))
        waiting = stored.filter("not now").join(left, CIRCUIT, "left").withColumn(
            "remaining", F.coalesce("left", "remaining")).filter("nameplate_rating_mw <= remaining").select(*waiting.columns)
        done += 1
        if waiting.isEmpty():
            return spark.read.schema(ADMITTED_SCHEMA).parquet(*[f"{folder}/admitted/round={n}" for n in range(done)])


def queue_headroom_allocation_df(current: DataFrame, planned: DataFrame, parts: int | None = None,
                                 stretch: int = STRETCH) -> DataFrame:
    """Admit each circuit's planned projects in queue order while they fit.

    ``parts`` sets how many parts the sorted queue has; by default their size decides.
    """
    folder = new_run_folder(current.sparkSession, "queue-admission")
    roomy, contested = split_by_headroom(queue_in_order(current, planned, folder, parts))
    result = [*CIRCUIT, "project_id", F.col("queue_order").cast("int").alias("queue_order"), "admitted", "remaining_after"]
    all_fit = roomy.withColumn("admitted", F.lit(True)).withColumn("remaining_after", F.col("capacity") - F.col("asked"))
    judged = contested.join(admit_in_rounds(contested, folder, stretch), [*CIRCUIT, "queue_order"], "left")
    so_far = Window.partitionBy(*CIRCUIT, "part").orderBy("queue_order").rowsBetween(Window.unboundedPreceding, 0)
    before = _carried(judged, F.min, least_before=F.min("remaining"))
    first_fit = judged.withColumn("least", F.min("remaining").over(so_far)).join(before, [*CIRCUIT, "part"]).withColumn(
        "admitted", F.col("remaining").isNotNull()).withColumn(
        "remaining_after", F.least("capacity", "least", "least_before"))
    return all_fit.select(*result).unionByName(first_fit.select(*result))


def queue_headroom_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Queue-order admission of planned projects on every current circuit."""
    layers = Layers(spark, root)
    return queue_headroom_allocation_df(layers.current_circuits, layers.planned)
