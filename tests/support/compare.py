"""Helpers for comparing job output with expected results."""

import math
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from postfeed.jobs import Job
from postfeed.statements import has_statement, build_statement
from tests.support import by_hand
from tests.support.tables import TABLE_SCHEMAS


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a query in DuckDB over the tables of a data folder."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return conn.sql(query).to_arrow_table()


def is_exact(job: Job) -> bool:
    """Return whether the job has an exact reference implementation in SQL or Python."""
    return has_statement(job) or hasattr(by_hand, job.__name__)


@cache
def expected_rows(job: Job, folder: str) -> list[dict]:
    """Compute an exact job's expected rows by running its reference on a data folder."""
    if has_statement(job):
        return run_sql(folder, build_statement(job)).to_pylist()
    return list(getattr(by_hand, job.__name__)(folder))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def assert_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that rows and column order match, ignoring row order and float rounding errors."""

    def sort_key(row: dict) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    actual = sorted(collect_rows(df), key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)} are not {list(expected_row)}"
        assert all(
            map(_same, row.values(), expected_row.values())
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def _same(value, wanted) -> bool:
    if type(value) is not type(wanted):
        return False
    if isinstance(value, float):
        return math.isclose(value, wanted, rel_tol=1e-7, abs_tol=1e-12)
    return value == wanted
