from __future__ import annotations

import os

import pytest

from standledger import FlatReports, StarReports, session_builder
from tests import sample
from tests.odd_rows import copy_with_nulls_and_duplicates


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def get_project_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_project():
    return get_project_path("sf0.001")


@pytest.fixture(scope="session")
def medium_project():
    return get_project_path("sf0.01")


@pytest.fixture(scope="session")
def large_project():
    return get_project_path("sf0.1")


@pytest.fixture(scope="session")
def odd_project(medium_project, tmp_path_factory):
    """A shuffled copy of the medium project with extra nulls and duplicate rows."""
    return copy_with_nulls_and_duplicates(
        medium_project, tmp_path_factory.mktemp("odd")
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def rules(spark):
    return sample.rules(spark)


@pytest.fixture(scope="session")
def star(spark, rules):
    return StarReports(sample.star_run(spark), rules)


@pytest.fixture(scope="session")
def flat(spark, rules):
    return FlatReports(sample.flat_run(spark), rules)
