"""Streaming ingestion, upserts and refreshes: same results as the batch
definitions, whatever the split, order or restarts of the deliveries."""

import os
import random
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from feederline.plans import gold_sql
from feederline.plans.projects import silver_installed
from feederline.sources.feeds import feed_path
from tests.conftest import assert_matches_sql


def split_deliveries(root, names, seed=7):
    """Write each feed as one file per delivery stamp into a landing folder.

    Returns (landing folders by feed, files per feed in a shuffled arrival order).
    """
    base = tempfile.mkdtemp(prefix="feederline-landing-")
    files = {}
    rng = random.Random(seed)
    for name in names:
        table = pq.read_table(feed_path(root, name))
        stamps = sorted(set(table.column("ingestion_timestamp").to_pylist()))
        staged = []
        for i, stamp in enumerate(stamps):
            part = table.filter(pc.equal(table.column("ingestion_timestamp"), stamp))
            path = os.path.join(base, "staged", name, f"delivery-{i:04d}.parquet")
            os.makedirs(os.path.dirname(path), exist_ok=True)
            pq.write_table(part, path)
            staged.append(path)
        rng.shuffle(staged)
        files[name] = staged
        os.makedirs(os.path.join(base, "landing", name), exist_ok=True)
    return {n: os.path.join(base, "landing", n) for n in names}, files


def land(files, landing, upto):
    for name, paths in files.items():
        for path in paths[:upto]:
            target = os.path.join(landing[name], os.path.basename(path))
            if not os.path.exists(target):
                os.link(path, target)


def test_stored_circuit_tables_match_sql(spark, odd_root):
    from feederline.plans import circuits_sql
    from feederline.streaming import publish

    assert_matches_sql(publish.silver_circuits_stored(spark, odd_root), odd_root, circuits_sql.SILVER_CIRCUITS_SQL)
    assert_matches_sql(publish.current_circuits_stored(spark, odd_root), odd_root, circuits_sql.CURRENT_CIRCUITS_SQL)
    assert_matches_sql(publish.gold_circuit_stored(spark, odd_root), odd_root, gold_sql.GOLD_CIRCUIT_SQL)
