"""Shared fixtures for Spark sessions and source datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.conform.star import StoredStar
from starloom.operators.parallel import run_concurrently
from starloom.plans.warehouse import Warehouse
from starloom.session import build_session
from starloom.sources.tables import FIRST_LOAD_AT, read_table
from tests.folders import write_source_tables
from tests.messy import generate_messy_tables

Check = Callable[[SparkSession, str], None]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.retainedStages": "100000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session that simulates large tables by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables, such as {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def stored_messy(spark: SparkSession, messy: str) -> StoredStar:
    """Return the star schema of a warehouse loaded with the messy extract and its change files."""
    warehouse = Warehouse.temporary(spark, messy)
    warehouse.full_load(started_at=FIRST_LOAD_AT)
    warehouse.load_change_files(read_table(spark, messy, "customer_feed"))
    return warehouse.star()


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def everywhere(
    spark: SparkSession, spread: SparkSession, sample: str, messy: str, empty: str
) -> Callable[[Check], None]:
    """Return a function that runs a check on sample data, messy data split across tasks, and empty tables."""

    def run_case(check: Check, session: SparkSession, folder: str) -> None:
        try:
            check(session, folder)
        except Exception as error:
            error.add_note(f"on the tables in {folder}")
            raise

    def run_all_cases(check: Check) -> None:
        cases = [(spark, sample), (spread, messy), (spark, empty)]
        run_concurrently(spark, [partial(run_case, check, *case) for case in cases])

    return run_all_cases
