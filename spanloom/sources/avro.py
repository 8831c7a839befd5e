"""Avro archives of spans and traces."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from spanloom.functions.time import join_ns, utc_date, utc_hour, ns_to_ms
from spanloom.sources import schemas
from spanloom.sources.sinks import AVRO, write_table

SPAN_PARTITION_COLUMNS = ("event_date", "event_hour")
SPAN_ARCHIVE_SCHEMA = schemas.build_struct(
    schemas.build_struct(seq=LongType(), span_index=IntegerType()),
    schemas.PUBLISHED_SPAN,
    event_date=DateType(),
    event_hour=IntegerType(),
)
TRACE_ARCHIVE_SCHEMA = schemas.build_struct(
    schemas.with_span_index(schemas.TRACE_LOG), layout=StringType()
)


def _rename_to_schema(
    source_schema: StructType, target_schema: StructType
) -> list[Column]:
    """Cast and rename source columns to ``target_schema`` by position, including nested fields."""
    field_pairs = zip(source_schema.names, target_schema, strict=True)
    return [
        col(name).cast(field.dataType).alias(field.name) for name, field in field_pairs
    ]


def write_span_archive(records: DataFrame, path: str) -> None:
    """Write span-log records in the published schema, partitioned by UTC start date and hour."""
    start_ms = ns_to_ms(join_ns("start_time"))
    archive_df = records.select(
        *(name for name in ("seq", "span_index") if name in records.columns),
        *_rename_to_schema(schemas.SPAN, schemas.PUBLISHED_SPAN),
        utc_date(start_ms).alias("event_date"),
        utc_hour(start_ms).alias("event_hour"),
    )
    write_table(archive_df, path, partition_by=SPAN_PARTITION_COLUMNS, file_format=AVRO)


def read_span_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived spans with span-log column names. Date and hour filters prune partitions."""
    columns = _rename_to_schema(schemas.PUBLISHED_SPAN, schemas.SPAN)
    archive_df = spark.read.format(AVRO).schema(SPAN_ARCHIVE_SCHEMA).load(path)
    return archive_df.select("seq", "span_index", *SPAN_PARTITION_COLUMNS, *columns)


def write_trace_archive(records: DataFrame, path: str) -> None:
    """Write nested trace records, including the ``layout`` column naming their source schema."""
    write_table(records, path, file_format=AVRO)


def read_trace_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived trace records."""
    return spark.read.format(AVRO).schema(TRACE_ARCHIVE_SCHEMA).load(path)
