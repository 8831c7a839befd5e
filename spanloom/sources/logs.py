"""Batch and streaming log readers. A log is a Parquet file or a directory tree of Parquet files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx
from pyspark.sql.types import StructType

from spanloom.sources import files, layouts, schemas


def open_log(spark: SparkSession, path: str) -> str:
    """Create the log directory if needed, so that it can be read before the first append."""
    files.make_folder(spark, path)
    return path


def read_log(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all records under ``path`` with the given schema."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_log(
    spark: SparkSession, source: str | DataFrame, schema: StructType
) -> DataFrame:
    """Stream a log from a path or an existing streaming DataFrame.

    Each micro-batch reads all files added since the previous one, so a log whose files are
    published in arrival order is also read in that order. If ``schema`` includes ``span_index``
    and the log does not, it defaults to 0.
    """
    if isinstance(source, str):
        source = (
            spark.readStream.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(source)
        )
    if "span_index" in schema.names:
        source = layouts.with_default_span_index(source)
    return source.select(*schema.names)


def stream_span_log(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Stream a span log, whether or not its records came from collector batches."""
    return stream_log(spark, source, schemas.with_span_index(schemas.SPAN_LOG))


def compute_range_bounds(
    log_df: DataFrame, order: Column, num_ranges: int
) -> list[int]:
    """Return inclusive upper bounds on ``order`` for up to ``num_ranges`` similarly sized ranges."""
    if num_ranges < 1:
        raise ValueError(f"a log needs at least one range, not {num_ranges}")
    percentiles = [index / num_ranges for index in range(1, num_ranges + 1)]
    bounds, max_value = log_df.agg(
        percentile_approx(order, percentiles, 10 * num_ranges), F.max(order)
    ).first()
    return (
        []
        if max_value is None
        else sorted({bound for bound in bounds[:-1] if bound < max_value} | {max_value})
    )


def _stored_schema(spark: SparkSession, path: str) -> StructType:
    return spark.read.option("recursiveFileLookup", True).parquet(path).schema


def _resolve_schema(
    declared_schema: StructType, stored_schema: StructType
) -> StructType:
    return (
        schemas.with_span_index(declared_schema)
        if "span_index" in stored_schema.names
        else declared_schema
    )


def read_raw_span_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw spans, including ``span_index`` if the log has that column."""
    return read_log(
        spark, path, _resolve_schema(schemas.RAW_SPANS, _stored_schema(spark, path))
    )


def read_span_log(spark: SparkSession, path: str) -> DataFrame:
    """Read typed span records, including ``span_index`` if the log has that column."""
    return read_log(
        spark, path, _resolve_schema(schemas.SPAN_LOG, _stored_schema(spark, path))
    )


def read_trace_log(spark: SparkSession, path: str) -> DataFrame:
    """Read published traces in their stored layout, nested or flat. Other layouts are rejected."""
    stored_schema = _stored_schema(spark, path)
    declared_schema = schemas.TRACE_LAYOUTS[layouts.trace_layout(stored_schema)]
    return read_log(spark, path, _resolve_schema(declared_schema, stored_schema))


def table_path(data_dir: str, table: str) -> str:
    """Return the path under ``data_dir`` of a table listed in :data:`schemas.TABLES`."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_log(spark, table_path(data_dir, table), schemas.TABLES[table])


def read_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the span log in ``data_dir`` and convert its complete records to spans."""
    return layouts.spans_from_records(read_table(spark, data_dir, "span_log"))
