"""Admission of queued projects. All rows are made up."""

import random

from feederline.plans.allocation import queue_headroom_allocation_df, queue_in_order, split_by_headroom


def test_only_contested_circuits_need_a_pass_in_order(spark, tmp_path):
    rng = random.Random(4)
    capacity = {"roomy": 1000.0, "exact": 6.0, "full": 20.0, "tiny": 0.5}
    queue = {"exact": [1.0, 2.0, 3.0], **{c: [rng.choice((0.7, 2.5, 4.0, 9.0)) for _ in range(40)] for c in ("roomy", "full", "tiny")}}
    current = spark.createDataFrame([("1", c, mw) for c, mw in capacity.items()],
                                    "utility_id string, circuit_id string, max_hosting_capacity_mw double")
    planned = spark.createDataFrame(
        [("1", c, f"{c}{i:02}", mw, None, None) for c, ratings in queue.items() for i, mw in enumerate(ratings)],
        "utility_id string, circuit_id string, project_id string, nameplate_rating_mw double, queue_position timestamp, "
        "planned_installation_date date")
    roomy, contested = split_by_headroom(queue_in_order(current, planned, str(tmp_path)))
    assert {r.circuit_id for r in roomy.collect()} == {"roomy"}
    assert {r.circuit_id for r in contested.collect()} == {"exact", "full", "tiny"}

    expected = {}
    for circuit, ratings in queue.items():
        left = capacity[circuit]
        for i, mw in enumerate(ratings):
            fits = mw <= left
            left -= mw * fits
            expected[f"{circuit}{i:02}"] = (i + 1, fits, round(left, 6))
    # whole queues in one pass, then every queue spread over parts that are visited in several rounds
    for settings in ({}, {"parts": 12, "stretch": 1}):
        found = queue_headroom_allocation_df(current, planned, **settings).collect()
        assert {r.project_id: (r.queue_order, r.admitted, round(r.remaining_after, 6)) for r in found} == expected


def test_no_queue_gives_no_rows(spark):
    current = spark.createDataFrame([("1", "c", 5.0)], "utility_id string, circuit_id string, max_hosting_capacity_mw double")
    planned = spark.createDataFrame([], "utility_id string, circuit_id string, project_id string, nameplate_rating_mw double, "
                                    "queue_position timestamp, planned_installation_date date")
    assert queue_headroom_allocation_df(current, planned).collect() == []
