"""Helpers for running queries in end-to-end tests.

Query planning dominates the runtime on small datasets, so queries are run concurrently.
"""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import Row, SparkSession

from spanloom.catalog import QUERIES
from tests.support.by_hand import filter_complete_spans
from tests.support.rows import read_table_records

_MAX_CONCURRENT_QUERIES = 6


class QueryResult(NamedTuple):
    """The schema and collected rows of a query run against a data directory."""

    query: str
    data_dir: str
    dtypes: list[tuple[str, str]]
    rows: list[Row]

    def input(self, table: str) -> list[dict]:
        return read_table_records(self.data_dir, table)

    def input_spans(self) -> list[dict]:
        return filter_complete_spans(self.input("span_log"))


def parametrize_queries(*queries: str) -> pytest.MarkDecorator:
    """Parametrize the ``answer`` fixture so a test runs once per query and data directory."""
    return pytest.mark.parametrize("answer", queries, indirect=True)


def run_queries(
    spark: SparkSession, data_dir: str, query_names: Iterable[str]
) -> dict[str, Future]:
    def run_query(name: str) -> QueryResult:
        result_df = QUERIES[name](spark, data_dir)
        return QueryResult(name, data_dir, result_df.dtypes, result_df.collect())

    with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}
