"""Duplicate registrations are found without their ids. All projects and addresses are made up here."""

import random

from feederline.plans.linkage import same_projects

SCHEMA = ("project_id string, project_type string, nameplate_rating_mw double, circuit_id string, "
          "interconnection_cost double, service_address string")


def test_copies_with_typing_errors_are_found_and_neighbours_are_not(spark):
    rng = random.Random(5)

    def mostly(value):
        return value if rng.random() < 0.9 else None

    streets = ["Harbor View Ave", "Tamarack Blvd", "Łąkowa St", "Quarry Rd", "Orchard Way", "Kestrel Ln"]
    projects, copies = [], []
    for i in range(400):
        address = f"{rng.randint(1, 9999)} {rng.choice(streets)}, {rng.choice(['Ashby', 'Fenwick', 'Holloway'])}"
        circuit = "hot" if i % 3 == 0 else f"c{rng.randrange(40)}"
        rest = (rng.choice(["Solar", "Battery", None]), mostly(round(rng.lognormvariate(-2, 1), 4)), circuit,
                mostly(round(rng.uniform(1e3, 1e5), 2)))
        projects.append((f"p{i}", *rest, address))
        if i % 2:
            for _ in range(rng.randint(1, 2)):
                place = rng.randrange(len(address))
                address = address[:place] + rng.choice(["", "x", "7" + address[place]]) + address[place + 1:]
            copies.append((f"q{i}", *rest, address.upper()))
    odd = [("n1", None, None, None, None, None), ("n2", None, float("nan"), None, None, "  "),
           ("n3", None, None, None, None, "somewhere " * 300)]
    found = same_projects(spark.createDataFrame(projects + copies + odd, SCHEMA)).collect()
    right = [row for row in found if row.project_id[1:] == row.other_id[1:]]
    assert len(right) >= 0.95 * len(copies) and len(right) >= 0.98 * len(found)
    assert all(0.5 <= row.match_probability <= 1 for row in found)


def test_no_projects(spark):
    assert same_projects(spark.createDataFrame([], SCHEMA)).isEmpty()
