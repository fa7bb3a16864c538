from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tallylake.queries.index import QUERIES
from tallylake.sources.lake import Lake
from tests import exports
from tests.comparison import QueryResult, get_physical_plan

_MAX_CONCURRENT_QUERIES = 6

# Large memory pages, the optimizing JIT and diagnostics only add overhead to thousands of tiny jobs.
_SMALL_INPUT_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        **_SMALL_INPUT_CONF,
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """A session that mimics large-table plans by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture
def folder(tmp_path) -> Path:
    """The local root directory of `lake`, with characters that require URL encoding."""
    return tmp_path / "my läke+100%"


@pytest.fixture
def lake(spark, folder) -> Lake:
    return Lake(spark, str(folder))


class _ExportDirs(dict):
    """Export directories by name. The sample resolves lazily, so only its tests need TEST_DATA_DIR."""

    def __missing__(self, name: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"]) / {"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def export_dirs(tmp_path_factory) -> dict[str, str]:
    return _ExportDirs(
        odd=exports.write_export(
            tmp_path_factory.mktemp("odd"), exports.generate_edge_case_tables()
        ),
        empty=exports.write_export(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(scope="module")
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write a module makes with auto-broadcast disabled."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        if writer._spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
            plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield plans


@pytest.fixture(scope="module")
def running_queries(
    request, spark, shuffling_spark, export_dirs, written_plans
) -> Iterator[dict[tuple, Future]]:
    """Run the queries for a module's selected tests concurrently, as one query leaves cores idle."""

    def run_query(export: str, query: str) -> QueryResult:
        session = shuffling_spark if export == "odd" else spark
        return QueryResult.of(
            QUERIES[query](session, export_dirs[export]), export_dirs[export]
        )

    selected_cases = dict.fromkeys(
        (item.callspec.params["export"], item.callspec.params["query"])
        for item in request.session.items
        if item.module is request.module and "answer" in item.fixturenames
    )
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(running_queries, export, query) -> QueryResult:
    """The query result for the test's `query` and `export` parameters."""
    return running_queries[export, query].result()
