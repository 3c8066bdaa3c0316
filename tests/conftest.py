import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest

from tests.support.awkward import (
    awkward_tables,
    with_equal_durations,
    with_one_trip,
    with_only_nulls,
)
from tests.support.tables import write_tables
from tripstats.catalog import JOBS
from tripstats.definitions import with_views
from tripstats.session import build_session
from tripstats.sources.tables import SCHEMAS

DATASET_BUILDERS = {
    "awkward": awkward_tables,
    "empty": dict,
    "single": with_one_trip,
    "constant": with_equal_durations,
    "nulls": with_only_nulls,
}
DEFAULT_DATASETS = ("sf0.001", "awkward")
UNSCALABLE_OPERATORS = {
    "cross join": "CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": "BatchEvalPython",
    "window without a partition": r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )",
}


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        action="append",
        help=f"check the jobs on this input: {', '.join(DATASET_BUILDERS)}, or a folder in TEST_DATA_DIR (repeatable)",
    )
    parser.addoption(
        "--conf",
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE (repeatable)",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset", metafunc.config.getoption("data", None) or DEFAULT_DATASETS
        )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # This zone has a DST gap in the first hour of 2018-11-04, which exposes any use of the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.crossJoin.enabled": "false",
    }
    settings |= dict(
        setting.split("=", 1)
        for setting in request.config.getoption("conf", None) or ()
    )
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Build a DataFrame from tuples and a schema."""

    def create_df(rows, schema):
        empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
        records = [dict(zip(empty_table.schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, empty_table.schema), schema
        )

    return create_df


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Resolve a dataset name to its input directory."""
    dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **build())
        for name, build in DATASET_BUILDERS.items()
    }
    return lambda dataset: dirs.get(dataset) or os.path.join(
        os.environ["TEST_DATA_DIR"], dataset
    )


@pytest.fixture(scope="session")
def sql_on():
    """Run DuckDB SQL against an input directory. Queries may reference the library's shared views."""

    def run_query(data_dir, query):
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                path = Path(data_dir, f"{table}.parquet")
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
            cursor = connection.execute(with_views(query))
            column_names = [column[0] for column in cursor.description]
            return [dict(zip(column_names, row)) for row in cursor.fetchall()]

    return run_query


@pytest.fixture
def sql(sql_on, folder_of, dataset):
    """Run DuckDB SQL against the test's dataset."""
    return lambda query: sql_on(folder_of(dataset), query)


def get_selected_job_datasets(session):
    """Return the (job, dataset) pair of each selected test that uses the ``result`` fixture."""
    test_params = (
        item.callspec.params for item in session.items if "result" in item.fixturenames
    )
    return [(params["job"], params["dataset"]) for params in test_params]


@pytest.fixture(scope="session", autouse=True)
def start_jobs_early(request):
    """Start the selected jobs in the background so that they overlap with earlier tests."""
    if get_selected_job_datasets(request.session):
        request.getfixturevalue("outcomes")


class JobResult(NamedTuple):
    table: pa.Table
    plan: str


@pytest.fixture(scope="session")
def outcomes(request, spark, folder_of):
    """Run the requested jobs and cache their results. Jobs run concurrently because each leaves most cores idle."""

    def run_job(job, dataset):
        result_df = JOBS[job](spark, folder_of(dataset))
        return JobResult(
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    def get_or_submit(job, dataset):
        if (job, dataset) not in futures:
            futures[job, dataset] = pool.submit(run_job, job, dataset)
        return futures[job, dataset]

    futures, pool = {}, ThreadPoolExecutor(6)
    for job, dataset in get_selected_job_datasets(request.session):
        get_or_submit(job, dataset)
    yield lambda job, dataset: get_or_submit(job, dataset).result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(outcomes, job, dataset):
    """Return the job's output rows for the dataset, asserting that its physical plan has no unscalable operators."""
    table, plan = outcomes(job, dataset)
    assert [
        name
        for name, pattern in UNSCALABLE_OPERATORS.items()
        if re.search(pattern, plan)
    ] == []
    return table.to_pylist()
