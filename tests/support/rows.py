"""Test record builders for each log table. All names and IDs in the tests are synthetic."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from spanloom.sources import schemas
from spanloom.sources.layouts import spans_from_records
from spanloom.sources.logs import table_path

MS = 1_000_000
SECOND = 1_000_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def ms_to_datetime(ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=ms)


def start_time(ns: int) -> dict:
    return {"seconds": ns // SECOND, "nano_adjust": ns % SECOND}


def ns_to_agent_time(ns: int | None) -> dict | None:
    return None if ns is None else {"seconds": ns // SECOND, "nanos": ns % SECOND}


def span(
    trace: str, operation: str, start_ns: int, end_ms: int | None = None, **fields
) -> dict:
    """Build a span log record without a log position."""
    end_ms = start_ns // MS + 5 if end_ms is None else end_ms
    return {
        "trace_id": trace,
        "start_time": start_time(start_ns),
        "end_ms": end_ms,
        "duration_ms": end_ms - start_ns // MS,
        "operation_name": operation,
        "request_count": 1,
        "hostname": "host",
        "app_name": "app",
        **fields,
    }


def raw_span(
    trace: int,
    number: int,
    parent: int | None,
    start_ns: int = 0,
    end_ns: int = 10,
    **fields,
) -> dict:
    """Build a raw span without a log position, encoding the integer IDs as bytes."""
    attributes = {
        "method_fqn": fields.pop("operation", f"op{number}"),
        "host": fields.pop("host", "host"),
        "application_name": fields.pop("app", "app"),
    }
    return {
        "trace_id": trace.to_bytes(16, "big"),
        "span_id": number.to_bytes(8, "big"),
        "parent_span_id": None if parent is None else parent.to_bytes(8, "big"),
        "start_time": ns_to_agent_time(start_ns),
        "end_time": ns_to_agent_time(end_ns),
        "status_code": None,
        "attributes": attributes,
        **fields,
    }


def assign_log_positions(records: list[dict], first_seq: int = 1) -> list[dict]:
    """Assign log positions to records, defaulting a missing span ID to the generated ``seq``."""
    return [
        {
            "seq": seq,
            "append_time": ms_to_datetime(1_000_000 + seq),
            "span_id": str(seq),
            **record,
        }
        for seq, record in enumerate(records, first_seq)
    ]


def to_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(schemas.TABLES[table_name]))


def frame(spark: SparkSession, table_name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table_name, assign_log_positions(records))
    )


def create_spans_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return spans_from_records(frame(spark, "span_log", records))


def append_file(log_dir: Path, table_name: str, records: list[dict]) -> str:
    """Add a Parquet file to ``log_dir`` atomically, as streaming file sources require."""
    log_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(log_dir.iterdir())):04d}.parquet"
    pq.write_table(to_arrow_table(table_name, records), log_dir / f".{file_name}")
    (log_dir / f".{file_name}").rename(log_dir / file_name)
    return str(log_dir)


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from ``data_dir``, sorted by its first column (arrival order for logs)."""
    raw_table = pq.read_table(table_path(data_dir, table_name))
    typed_table = raw_table.cast(to_arrow_schema(schemas.TABLES[table_name]))
    return typed_table.sort_by(typed_table.column_names[0]).to_pylist()


def read_parquet_rows(directory: Path, *columns: str) -> list:
    """Read all Parquet files under ``directory`` as dicts, or as tuples of ``columns`` if given."""
    tables = (pq.ParquetFile(file).read() for file in directory.rglob("part-*"))
    rows = [row for table in tables for row in table.to_pylist()]
    return [tuple(row[name] for name in columns) for row in rows] if columns else rows


def read_text_output(directory: Path) -> str:
    return "".join(
        file.read_text("utf-8") for file in sorted(directory.rglob("part-*.txt"))
    )
