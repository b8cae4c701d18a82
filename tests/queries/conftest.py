from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pytest

from tests.support import executed_plans, get_executed_plan, collect_sorted_rows


@dataclass(frozen=True)
class Result:
    table: pa.Table
    plan: str

    @property
    def rows(self) -> list[tuple]:
        return collect_sorted_rows(
            [tuple(row.values()) for row in self.table.to_pylist()]
        )

    def by(self, *sort_columns: str) -> pd.DataFrame:
        return self.table.to_pandas().sort_values(list(sort_columns), ignore_index=True)


@pytest.fixture(scope="package")
def running(request, spark, folder):
    """Yield a future for each selected test's query. Queries run concurrently because one alone leaves most cores idle."""

    def run_query(query) -> Result:
        with executed_plans(spark, wait=False) as intermediate_plans:
            df = query(spark, folder)
            table = df.toArrow()
        return Result(table, "\n".join([*intermediate_plans, get_executed_plan(df)]))

    selected_tests = [
        item for item in request.session.items if "running" in item.fixturenames
    ]
    queries = [item.callspec.params["query"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, query) -> Result:
    """Return the result of the query specified by :func:`tests.support.parametrize_queries`."""
    return running[query].result()
