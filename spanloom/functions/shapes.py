"""Fixed-size IDs for call patterns (shapes).

A pattern can contain hundreds of long names, which makes it a poor shuffle and sort key. Its ID is
the SHA-256 of a length-prefixed encoding of the names, so distinct patterns have distinct
encodings regardless of the characters they contain.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    concat,
    concat_ws,
    conv,
    lpad,
    octet_length,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

SHAPE_FIELDS = ("operation_name", "hostname", "app_name")


def _encode_names(*names: Column | str) -> Column:
    """Encode a tuple of names as an unambiguous, length-prefixed string."""
    parts = [
        part for name in names for part in (octet_length(name).cast("string"), name)
    ]
    return concat_ws(":", *parts)


def digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a string or binary value."""
    return unhex(sha2(value, 256))


def shape_id(spans: Column | str) -> Column:
    """Hash the ordered (operation, host, app) tuples of a merged span array into a shape ID."""
    entries = transform(
        spans, lambda span: _encode_names(*(span[name] for name in SHAPE_FIELDS))
    )
    return digest(concat_ws(",", entries))


def entry_digest(position_col: str) -> Column:
    """Return the hex SHA-256 of a row's (operation, host, app) and its position in a shape."""
    return sha2(_encode_names(col(position_col).cast("string"), *SHAPE_FIELDS), 256)


def running_shape_id(digest_col: str, window: WindowSpec) -> Column:
    """Compute a running shape ID by XORing 180 bits of each :func:`entry_digest` over ``window``.

    Unlike rehashing the whole shape, this has a constant cost per row. These IDs are comparable
    only with each other, not with those from :func:`shape_id`.
    """
    words = [
        conv(substring(digest_col, pos, 15), 16, 10).cast("long") for pos in (1, 16, 31)
    ]
    hex_words = [lpad(F.hex(bit_xor(word).over(window)), 16, "0") for word in words]
    return unhex(concat(*hex_words))


def shape_of(spans: Column | str) -> Column:
    """Return the shape as ``array<struct<operation_name, hostname, app_name>>``."""
    return transform(
        spans, lambda span: struct(*(span[name].alias(name) for name in SHAPE_FIELDS))
    )


def format_shape(spans: Column | str) -> Column:
    """Format a shape for display, with one line of tab-separated fields per span."""
    lines = transform(
        spans, lambda span: concat_ws("\t", *(span[n] for n in SHAPE_FIELDS))
    )
    return array_join(lines, "\n")
