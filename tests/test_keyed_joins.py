"""The as-of join and the search for similar keys, against brute force over small rows made up here."""

import random

from feederline.operators.asof import as_of_join
from feederline.operators.similar_keys import keys_within_two_edits


def test_as_of_join_equals_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([None, *range(12)])) for i in range(300)]
    versions = [(key, start, rng.choice([None, rng.random()])) for key in ("a", "b", "d") for start in (2, 5, 9)]
    found = as_of_join(spark.createDataFrame(rows + rows[:1], "id int, key string, at int"),
                       spark.createDataFrame(versions, "key string, since int, value double"), ["key"], "at", "since")

    def version(key, at):
        valid = [v[1:] for v in versions if key == v[0] and at is not None and v[1] <= at]
        return max(valid, key=lambda v: v[0], default=(None, None))

    assert sorted(map(tuple, found.select("id", "since", "value").collect()), key=str) == sorted(
        [(i, *version(key, at)) for i, key, at in rows + rows[:1]], key=str)


def test_as_of_join_without_versions(spark):
    rows = spark.createDataFrame([("a", 1)], "key string, at int")
    none = spark.createDataFrame([], "key string, since int, value double")
    assert as_of_join(rows, none, ["key"], "at", "since").collect() == [("a", 1, None, None)]
    assert as_of_join(rows.limit(0), none, ["key"], "at", "since").isEmpty()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_keys_equal_all_pairs_compared(spark):
    rng = random.Random(2)

    def keys(count):
        made = {"".join(rng.choices("aAbé𝄞 ", k=rng.randint(0, 7))) for _ in range(count)}
        return [(rng.choice("12"), key) for key in sorted(made)] + [("1", None), ("1", "\tcircuit-0042 ")]

    left, right = keys(60), keys(60) + [("1", "CIRCUIT-0420"), ("1", "circuit-004"), ("2", "circuit-0042")]
    found = keys_within_two_edits(spark.createDataFrame(left, "utility string, asked string"),
                                  spark.createDataFrame(right, "utility string, known string"),
                                  "utility", "asked", "known")
    expected = [(u, a, b, edits(a.strip(" \t").upper(), b.strip(" \t").upper()))
                for u, a in left for v, b in right if u == v and a is not None and b is not None]
    assert sorted(map(tuple, found.collect())) == sorted(row for row in expected if row[3] <= 2)


def test_similar_keys_are_never_broadcast(spark):
    """A key has many patterns, which the driver could not hold for a large table."""
    keys = spark.createDataFrame([("1", "KTL-0001680")], "utility string, asked string")
    found = keys_within_two_edits(keys, keys.withColumnRenamed("asked", "known"), "utility", "asked", "known")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("1", "KTL-0001680", "KTL-0001680", 0)]
