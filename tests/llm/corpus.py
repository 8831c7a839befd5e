"""Helpers for building small synthetic corpora and checking queries against DuckDB."""

import random
import re
from collections.abc import Callable, Iterable
from importlib.resources import files

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.comparison import assert_same_rows

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "key",
    "spans",
    "end",
    "rank",
    "draw",
    "slice",
    "digest",
    "_input_0",
    "odd.name",
)

EDGE_CASE_ROWS = [
    (9_001, None),
    (9_002, ""),
    (9_003, " \t\r\n\n\n\n"),
    (9_004, "one"),
    (None, "a row without an id"),
    (None, None),
    (9_005, "a row that\nis there\ntwice over"),
    (9_005, "a row that\nis there\ntwice over"),
    (9_005, "the same id with another text"),
    (-(2**63), "naïve 😀 text with\x00odd characters"),
    (2**63 - 1, "the greatest id"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ru",
        "ten",
        "sha",
        "vo",
        "né",
        "di",
        "por",
        "el",
        "zu",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``(id, text[, lang, source])`` rows and add the passthrough columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = spark.createDataFrame(padded_rows, DOCUMENT_COLUMNS).coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in PASSTHROUGH_COLUMNS))


def assert_passed_through(rows: list) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)


def assert_matches_sql(
    query: Callable, spark: SparkSession, data_dir: str, name: str | None = None
) -> list:
    """Assert the query matches SQL file ``name`` (default: its own name) and return its rows."""
    sql = (files("spanloom.llm") / "sql" / f"{name or query.__name__}.sql").read_text(
        "utf-8"
    )
    rows = query(spark, data_dir).collect()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        actual = [[row[column] for column in expected.columns] for row in rows]
        assert_same_rows(actual, expected.fetchall())
    return rows


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node, numbered from 0, with the smallest node in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
