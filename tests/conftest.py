import inspect
import os
from functools import cache
from pathlib import Path

import pandas as pd
import pytest

from promolens.queries.directory import all_queries
from promolens.session import build_session
from tests.campaigns import (
    make_dirty_campaign,
    make_campaign_with_known_effects,
    write_inputs,
)
from tests.shapes import assert_schema_and_key

pytest.register_assert_rewrite("tests.comparisons")

_SHORT_JOB_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def sql_settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory) -> str:
    return write_inputs(spark, tmp_path_factory.mktemp("odd"), make_dirty_campaign())


@pytest.fixture(scope="session")
def planted_folder(spark, tmp_path_factory) -> str:
    return write_inputs(
        spark, tmp_path_factory.mktemp("planted"), make_campaign_with_known_effects()
    )


@pytest.fixture(scope="session")
def planted_outputs(tmp_path_factory) -> Path:
    """Return the output root for :func:`planted_result`, with one subfolder per query."""
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="session")
def planted_result(spark, planted_folder, planted_outputs):
    """Return a cached function that runs a built-in query with defaults and checks its schema and key."""

    @cache
    def run_query(name: str) -> pd.DataFrame:
        query = all_queries()[name]
        writes_output = "output_folder" in inspect.signature(query).parameters
        options = (
            {"output_folder": str(planted_outputs / name)} if writes_output else {}
        )
        result_df = query(spark, planted_folder, **options)
        return pd.DataFrame(
            assert_schema_and_key(name, result_df), columns=result_df.columns
        )

    return run_query
