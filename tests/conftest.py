import os
from functools import cache

import duckdb
import pandas as pd
import pytest

from classmill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Keep the working directory off the workers' sys.path, so tasks run without the package, as on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Test inputs are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partition boundaries even on tiny inputs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def duck(folder):
    """Return a DuckDB connection with a view for every table."""
    connection = duckdb.connect()
    for name in os.listdir(folder):
        connection.sql(
            f"CREATE VIEW {name.removesuffix('.parquet')} AS FROM '{folder}/{name}'"
        )
    return connection


@pytest.fixture(scope="session")
def table(folder):
    """Return a cached function that loads a table by name as a pandas DataFrame."""
    return cache(lambda name: pd.read_parquet(f"{folder}/{name}.parquet"))


@pytest.fixture(scope="session")
def result(spark, folder):
    """Return a function that collects a query's result as a pandas DataFrame, sorted by the given columns."""
    return (
        lambda query, *sort_cols: query(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values(list(sort_cols), ignore_index=True)
    )
