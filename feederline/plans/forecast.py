"""Growth of installed DER capacity on each circuit, and its forecast for the coming year.

A circuit gets new projects at a rate that rises or falls in a straight line over the deliveries seen, so its
installed capacity follows a quadratic curve.  Three numbers make the curve: how many projects came, how
early or late they came, and how large they are.  Few circuits have enough projects to estimate these
alone, so each number leans on the circuits of the same utility, the more the fewer projects there are.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feederline.functions.columns import is_valid_number, non_blank, positive_rating
from feederline.plans.circuits import current_circuits_df, silver_circuits_df
from feederline.plans.layers import Layers
from feederline.plans.projects import conform_installed_u1, conform_installed_u2

# Executors need no installed copy of this module: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = ["utility_id", "circuit_id"]

# No project on a distribution circuit is larger; ratings above were sent in kW.
LARGEST_PROJECT_MW = 20.0


def installed_projects(rows: DataFrame) -> DataFrame:
    """First delivery, newest circuit and newest rating of every installed project, one row each.

    Ratings are MW, with kW converted; NULL, NaN, zero and negative ones count as 0.
    """
    mw = F.col("nameplate_rating_mw")
    newest = F.max(F.struct("ingestion_date", "ingestion_timestamp", "circuit_id", "nameplate_rating_mw"))
    return (rows.filter(non_blank("project_id")).groupBy("utility_id", "project_id")
            .agg(F.min("ingestion_date").alias("first_installed"), newest.alias("newest"))
            .select("utility_id", "project_id", "first_installed", "newest.circuit_id", "newest.nameplate_rating_mw")
            .withColumn("mw", F.when(positive_rating(mw), F.when(mw > LARGEST_PROJECT_MW, mw / 1000).otherwise(mw))
                        .otherwise(0.0))
            .drop("nameplate_rating_mw"))


def delivery_periods(rows: DataFrame) -> DataFrame:
    """Per utility and delivery date, where in the time covered its new projects came, from -0.5 to 0.5.

    A project was installed at some time since the delivery before, so the middle of that period stands for it.
    What the first delivery holds was installed before the time covered; that delivery has no row.
    """
    by_date = Window.partitionBy("utility_id").orderBy("first_installed")
    whole = Window.partitionBy("utility_id")
    day = F.unix_date("first_installed")
    days = rows.select("utility_id", F.col("ingestion_date").alias("first_installed")).distinct()
    return (days.select("utility_id", "first_installed", ((day + F.lag(day).over(by_date)) / 2).alias("middle"),
                        F.min(day).over(whole).alias("start"), F.max(day).over(whole).alias("end"))
            .filter(F.col("middle").isNotNull())
            .select("utility_id", "first_installed", F.col("end").alias("last_day"),
                    (F.col("end") - F.col("start")).alias("days"),
                    ((F.col("middle") - F.col("start")) / (F.col("end") - F.col("start")) - 0.5).alias("moment")))


def expected_counts(circuits: pd.DataFrame) -> pd.DataFrame:
    """How many projects to expect in as much time again, for each number of projects seen at one utility.

    The circuits' true rates are taken to be a mix of Poisson rates.  The mix that explains the numbers of
    circuits by project count best is found by expectation-maximisation; the answer is the mean rate of
    the mix, given the count.  Sparse circuits move towards the usual rates, busy ones stay where they are.
    """
    seen, weight = circuits["seen"].to_numpy(float), circuits["circuits"].to_numpy(float)
    rates = np.geomspace(0.02, seen.max() + 1, 300)
    fit = seen[:, None] * np.log(rates) - rates
    fit = np.exp(fit - fit.max(axis=1, keepdims=True))
    mix = np.full(len(rates), 1 / len(rates))
    for _ in range(300):
        mix *= (weight / (fit @ mix)) @ fit / weight.sum()
    return circuits[["utility_id", "seen"]].assign(expected=fit @ (mix * rates) / (fit @ mix))


def _leaning_mean(name: str) -> tuple[list[Column], Column]:
    """Aggregates per utility, and from them a circuit's mean of ``name`` moved towards the utility's.

    The weight of the circuit's own mean is n / (n + within / between): the variance between its projects
    over the variance between circuits, both estimated by analysis of variance.  Circuits that differ no more
    than chance explains all get the utility's mean.
    """
    n, total, squares = F.col("seen"), F.col(f"{name}_sum"), F.col(f"{name}_squares")
    own_squares = F.when(n > 0, total * total / n)
    sums = [F.sum(total).alias(f"{name}_all"), F.sum(own_squares).alias(f"{name}_own"),
            F.sum(squares).alias(f"{name}_squares_all")]
    count, groups, mean = F.col("all_seen"), F.col("groups"), F.col(f"{name}_all") / F.col("all_seen")
    within = (F.col(f"{name}_squares_all") - F.col(f"{name}_own")) / F.greatest(count - groups, F.lit(1))
    between = ((F.col(f"{name}_own") - count * mean * mean - (groups - 1) * within)
               / F.greatest(count - F.col("seen_squares") / count, F.lit(1)))
    own = F.when((n > 0) & (between > 0), (total - n * mean) / (n + within / between))
    return sums, mean + F.coalesce(own, F.lit(0.0))


def adoption_forecast_df(installed: DataFrame, circuits: DataFrame, months: int = 12) -> DataFrame:
    """Expected installed capacity of every circuit for each of the coming ``months``.

    ``installed`` holds the conformed rows of all installed deliveries, ``circuits`` the current circuits.
    One row per circuit and month after its utility's last delivery: new_projects and new_mw are expected
    totals since that delivery, headroom_mw is the hosting capacity left then (NULL without a usable capacity).
    A utility without projects after its first delivery shows no growth to learn from and has no rows.
    """
    projects = installed_projects(installed)
    periods = delivery_periods(installed)  # one row per delivery
    placed = projects.join(F.broadcast(periods), ["utility_id", "first_installed"], "left")
    new = F.col("moment").isNotNull()
    stats = placed.groupBy(*KEY).agg(
        F.sum("mw").alias("installed_mw"), F.count("moment").alias("seen"),
        *[F.sum(F.when(new, value)).alias(f"{name}_{kind}")
          for name, column in (("moment", F.col("moment")), ("mw", F.col("mw")))
          for kind, value in (("sum", column), ("squares", column * column))])
    known = (circuits.select(*KEY, "max_hosting_capacity_mw").join(stats, KEY, "left")
             .fillna(0.0, ["installed_mw"]).fillna(0, ["seen"]))

    (late_sums, lateness), (size_sums, size) = _leaning_mean("moment"), _leaning_mean("mw")
    n = F.col("seen")
    utilities = known.groupBy("utility_id").agg(
        F.sum(n).alias("all_seen"), F.count_if(n > 0).alias("groups"), F.sum(n * n).alias("seen_squares"),
        *late_sums, *size_sums).filter(F.col("all_seen") > 0)
    spans = periods.groupBy("utility_id").agg(F.max("last_day").alias("last_day"), F.max("days").alias("days"))
    expected = (known.groupBy("utility_id", "seen").agg(F.count(F.lit(1)).alias("circuits"))
                .groupBy("utility_id").applyInPandas(expected_counts, "utility_id string, seen long, expected double"))

    # The rate over the time covered is 1 + slope * moment; its mean moment is slope / 12. It never turns negative.
    longest = months * 30.5 / F.col("days")
    curves = (known.join(F.broadcast(utilities), "utility_id").join(F.broadcast(spans), "utility_id")
              .join(expected, ["utility_id", "seen"])
              .withColumn("slope", F.greatest(F.least(12 * lateness, F.lit(2.0)), -1 / (0.5 + longest)))
              .withColumn("size", size))
    last = F.date_from_unix_date("last_day")
    ahead = curves.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(months)))).withColumn(
        "month", F.add_months(last, F.col("month")))
    part = F.datediff("month", last) / F.col("days")
    new_projects = F.col("expected") * part * (1 + F.col("slope") * (1 + part) / 2)
    capacity = F.col("max_hosting_capacity_mw")
    return (ahead.withColumn("new_projects", new_projects).withColumn("new_mw", F.col("new_projects") * F.col("size"))
            .withColumn("forecast_mw", F.col("installed_mw") + F.col("new_mw"))
            .select(*KEY, "month", "installed_mw", "new_projects", "new_mw", "forecast_mw", "max_hosting_capacity_mw",
                    F.when(is_valid_number(capacity), capacity - F.col("forecast_mw")).alias("headroom_mw")))


def _inputs(layers: Layers, upto: Column) -> tuple[DataFrame, DataFrame]:
    installed = conform_installed_u1(layers.feed("u1_installed_der")).unionByName(
        conform_installed_u2(layers.feed("u2_installed_der"))).filter(upto)
    circuits = current_circuits_df(silver_circuits_df(layers.feed("u1_circuit_segments").filter(upto),
                                                      layers.feed("u2_circuits").filter(upto)))
    return installed, circuits


def der_adoption_forecast(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Expected installed DER capacity per current circuit for each of the coming ``months``."""
    return adoption_forecast_df(*_inputs(Layers(spark, root), F.lit(True)), months)


def der_adoption_backtest(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """How well a forecast made ``months`` ago matches what has been installed since, per utility.

    The forecast sees only deliveries up to that day.  Root mean squared errors over all circuits known then,
    for projects and MW, stand beside those of expecting nothing new.
    """
    layers = Layers(spark, root)
    days = [layers.feed(name).agg(F.max("ingestion_date").alias("day")) for name in ("u1_installed_der", "u2_installed_der")]
    start = reduce(DataFrame.unionByName, days).agg(F.add_months(F.max("day"), -months)).first()[0]
    forecast = adoption_forecast_df(*_inputs(layers, F.col("ingestion_date") <= F.lit(start)), months)
    final = forecast.groupBy(*KEY).agg(F.max("new_projects").alias("new_projects"), F.max("new_mw").alias("new_mw"))
    came = (installed_projects(_inputs(layers, F.lit(True))[0]).filter(F.col("first_installed") > F.lit(start))
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("came"), F.sum("mw").alias("came_mw")))
    both = final.join(came, KEY, "left").fillna(0, ["came"]).fillna(0.0, ["came_mw"])

    def error(difference: Column) -> Column:
        return F.sqrt(F.avg(difference * difference))

    return both.groupBy("utility_id").agg(
        F.lit(start).alias("forecast_from"), F.count(F.lit(1)).alias("circuits"),
        F.sum("came").alias("new_projects"), F.sum("new_projects").alias("expected_projects"),
        F.sum("came_mw").alias("new_mw"), F.sum("new_mw").alias("expected_mw"),
        error(F.col("came") - F.col("new_projects")).alias("projects_error"),
        error(F.col("came").cast("double")).alias("projects_error_no_change"),
        error(F.col("came_mw") - F.col("new_mw")).alias("mw_error"),
        error(F.col("came_mw")).alias("mw_error_no_change"))
