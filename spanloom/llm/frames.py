"""Row key and column helpers shared by the corpus operators.

Operators compute their results on narrow rows and join them back to the texts. The join key
combines the id and a content hash, so null and duplicate ids need no special handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    lpad,
    shiftrightunsigned,
    substring,
    unhex,
    when,
    xxhash64,
)

_SIGN_BIT = -(2**63)


def row_key(id_col: str = "doc_id", content_col: str = "text") -> Column:
    """Build a 16-byte key from a row's id and content that sorts in id order, nulls last."""
    row_id = col(id_col).cast("long")
    null_flag = when(row_id.isNull(), "01").otherwise("00")
    unsigned_id = coalesce(row_id, lit(0)).bitwiseXOR(lit(_SIGN_BIT))
    digest = shiftrightunsigned(xxhash64(content_col), 8)
    hex_key = concat(
        null_flag, lpad(F.hex(unsigned_id), 16, "0"), lpad(F.hex(digest), 14, "0")
    )
    # Without the fallback, Spark treats the key as nullable and recomputes it for the null check.
    return coalesce(unhex(hex_key), lit(b""))


def extract_row_id(key: Column | str) -> Column:
    """Extract the id from a :func:`row_key`."""
    unsigned_id = conv(F.hex(substring(key, 2, 8)), 16, -10).cast("long")
    return when(
        substring(key, 1, 1) == lit(b"\0"), unsigned_id.bitwiseXOR(lit(_SIGN_BIT))
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a table that grows with the corpus has one plan at every size."""
    return df.hint("merge")


def _temp_column_name(position: int) -> str:
    return f"_input_{position}"


def set_aside(df: DataFrame, *required_cols: str) -> DataFrame:
    """Temporarily rename all but ``required_cols`` to avoid collisions with working columns."""
    required_names = {name.lower() for name in required_cols}
    indexed_names = enumerate(df.columns)
    return df.toDF(
        *(
            name if name.lower() in required_names else _temp_column_name(i)
            for i, name in indexed_names
        )
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, /, *output_cols: str
) -> DataFrame:
    """Undo :func:`set_aside` and append ``output_cols``, replacing same-named input columns."""
    current_names = set(df.columns)
    output_names = {name.lower() for name in output_cols}
    input_cols = [
        col(
            _temp_column_name(i) if _temp_column_name(i) in current_names else name
        ).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in output_names
    ]
    return df.select(*input_cols, *output_cols)
