import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import small_forum, tables
from threadlens.operators import sizing, skew


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        # Deliberately far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings, monkeypatch):
    """Force large-table code paths on small inputs: salt hot keys and disable broadcast joins."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", -1)
    forced_salting = skew.Salting(rows_per_shard=1, sample_share=1.0, min_bytes=0)
    monkeypatch.setattr(skew, "Salting", lambda: forced_salting)


@pytest.fixture(scope="module")
def ahead(request):
    """Precompute the selected cases of a parametrized test in a thread pool.

    ``ahead(node, run_case)`` returns ``run_case(**parameters)`` for the test case ``node``. Query
    planning dominates the runtime of jobs on small tables, so this speeds up such tests severalfold.
    """
    futures = {}

    def get_result(node, run_case):
        if node.nodeid not in futures:
            with ThreadPoolExecutor(4) as pool:
                for case in request.session.items:
                    if case.function is node.function:
                        futures[case.nodeid] = pool.submit(
                            run_case, **case.callspec.params
                        )
        return futures[node.nodeid].result()

    return get_result


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory):
    return small_forum.write(tmp_path_factory.mktemp("small"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return tables.write_messy_folder(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory):
    return tables.write_null_heavy_folder(tmp_path_factory.mktemp("bare"))
