"""Store folders and table writes."""

import tempfile

import pytest

from feederline.session import recommended_conf
from feederline.sources.storage import exists, is_dir, list_dirs, materialize, new_run_folder, work_root


class _NoCheckpointSession:
    """A stand-in session whose cluster names no checkpoint folder."""

    class conf:
        @staticmethod
        def get(key, default=None):
            return default

    class sparkContext:
        @staticmethod
        def getCheckpointDir():
            return None


def test_stateful_jobs_need_a_shared_checkpoint_folder(spark):
    with pytest.raises(ValueError):
        work_root(_NoCheckpointSession())
    root = work_root(spark)
    assert new_run_folder(spark, "x").startswith(root + "/feederline/x-")


def test_materialize_replaces_and_partitions(spark):
    path = tempfile.mkdtemp(prefix="feederline-table-") + "/t"
    materialize(spark.createDataFrame([(1, "a"), (2, "b")], "n int, p string"), path, ("p",))
    materialize(spark.createDataFrame([(3, "c")], "n int, p string"), path, ("p",))
    assert is_dir(spark, path) and exists(spark, f"{path}/_SUCCESS")
    assert list_dirs(spark, path) == ["p=c"]
    assert [r.n for r in spark.read.parquet(path).collect()] == [3]


def test_recommended_settings_enable_adaptive_skew_handling():
    conf = recommended_conf(64)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.shuffle.partitions"] == "64"
    assert conf["spark.sql.session.timeZone"] == "UTC"
