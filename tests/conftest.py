import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tastemap.scratch import materialize
from tastemap.session import build_session
from tests import sample_tables
from tests.comparison import LARGE_INPUT_SETTINGS


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tastemap tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # Hundreds of tiny queries run faster without the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a function that looks up results of the module's `QUERIES` by query and data directory.

    Small queries mostly wait on Spark's scheduler, so they are submitted up front and run
    concurrently in a separate session. The module's `SETTINGS`, if any, apply to that session.
    """
    session = spark.newSession()
    for name, value in getattr(request.module, "SETTINGS", {}).items():
        session.conf.set(name, value)

    def run_query(query, data_dir: str):
        return materialize(query(session, data_dir))

    pool, futures = ThreadPoolExecutor(5), {}
    for dir_fixture, queries in getattr(request.module, "QUERIES", {}).items():
        data_dir = request.getfixturevalue(dir_fixture)
        futures |= {
            (query, data_dir): pool.submit(run_query, query, data_dir)
            for query in queries
        }
    yield lambda query, data_dir: futures[query, data_dir].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_INPUT_SETTINGS)


@pytest.fixture
def shuffled_for_tables(monkeypatch) -> list[int]:
    """Record the number of shuffled rows for each Parquet write during a test."""
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_shuffled_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffled_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffled_rows(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_rows = metric.get().value() if metric.isDefined() else 0
        return node_rows + sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )

    def record_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan()
        plan.execute()
        shuffle_counts.append(count_shuffled_rows(plan))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffle_counts


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return sample_tables.write(
        tmp_path_factory.mktemp("odd"), sample_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return sample_tables.write(tmp_path_factory.mktemp("empty"), {})
