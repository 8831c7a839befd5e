"""Text formatting for IDs, output lines and span arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    substring,
    transform,
)


def hex_id(raw_id: Column | str, length: int | None = None) -> Column:
    """Encode a binary ID, or its first ``length`` bytes, as lowercase hex."""
    return lower(F.hex(raw_id if length is None else substring(raw_id, 1, length)))


def fill_template(template: str, *values: Column) -> Column:
    """Replace ``{}`` placeholders with ``values``; cheaper per row than ``format_string``."""
    prefix, *suffixes = template.split("{}")
    parts = [lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [value.cast("string"), lit(suffix)]
    return concat(*parts)


def format_span(span: Column, *fields: str) -> Column:
    """Format a span's ``fields`` as a colon-separated string."""
    return concat_ws(":", *(span[field].cast("string") for field in fields))


def format_spans(spans: Column | str, *fields: str) -> Column:
    """Format each span in an array with :func:`format_span` and join the results with commas."""
    return array_join(transform(spans, lambda span: format_span(span, *fields)), ",")
