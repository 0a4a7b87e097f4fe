"""Shared fixtures: a local Spark session, feed folders and result comparison."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from feederline.sources.feeds import FEEDS, feed_path

# Columns holding the run time; they can never match between two runs.
RUN_TIME_COLUMNS = {"silver_transformation_timestamp", "gold_transformation_timestamp", "last_refreshed"}
JSON_COLUMNS = {"technology_breakdown_json"}


def data_dir(scale: str) -> str:
    """Folder of the feed tables at one scale (``sf0.001``, ``sf0.01``, ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoint_dir = tempfile.mkdtemp(prefix="feederline-test-ckpt-")
    session = (SparkSession.builder.master("local[8]")
               .appName("feederline-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(checkpoint_dir)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every feed table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*FEEDS, "u1_segment_loads", "u2_circuit_loads"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, column):
    if value is None:
        return None
    if column in JSON_COLUMNS:
        return tuple(sorted((k, _norm(v, "")) for k, v in json.loads(value).items()))
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected_cols, expected_rows, ignore=RUN_TIME_COLUMNS):
    """Multiset equality of a Spark result and expected rows, by column name."""
    assert list(spark_df.columns) == list(expected_cols), (spark_df.columns, expected_cols)
    keep = [i for i, c in enumerate(expected_cols) if c not in ignore]
    cols = [expected_cols[i] for i in keep]
    got = sorted((tuple(_norm(r[i], cols[j]) for j, i in enumerate(keep)) for r in spark_df.collect()),
                 key=_sort_key)
    exp = sorted((tuple(_norm(r[i], cols[j]) for j, i in enumerate(keep)) for r in expected_rows), key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e), f"\n got {dict(zip(cols, g))}\n exp {dict(zip(cols, e))}"


def assert_matches_sql(spark_df, root, sql, ignore=RUN_TIME_COLUMNS):
    cols, rows = duckdb_rows(root, sql)
    assert_same_rows(spark_df, cols, rows, ignore)
