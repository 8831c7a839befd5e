"""Deduplicate runs of lines across a corpus, such as menus, footers, licences and copied text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    flatten,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spanloom.llm.arrays import WORD_PATTERN, bind, index_range
from spanloom.llm.frames import never_broadcast, restore_columns, row_key, set_aside
from spanloom.llm.spans import between, merge_spans, total_length
from spanloom.operators.skew import salted_join
from spanloom.sources.scratch import drop_materialized, materialize

# Use two 64-bit hashes, since a single one would collide across the windows of a large corpus.
_FINGERPRINT_COLUMNS = ("hash_a", "hash_b")


def _fingerprint_windows(lines: Column, width: int) -> Column:
    """Return the fingerprint and line range of each sliding window of ``width`` non-blank lines."""

    def build_window(line_numbers: Column, start: Column) -> Column:
        window_lines = [lines[line_numbers[start + offset]] for offset in range(width)]
        return struct(
            *(
                xxhash64(lit(name), *window_lines).alias(name)
                for name in _FINGERPRINT_COLUMNS
            ),
            line_numbers[start].alias("start"),
            (line_numbers[start + (width - 1)] + 1).alias("end"),
        )

    return bind(
        F.filter(index_range(size(lines)), lambda i: lines[i].rlike(WORD_PATTERN)),
        lambda line_numbers: transform(
            index_range(size(line_numbers) - (width - 1)),
            lambda start: build_window(line_numbers, start),
        ),
    )


def _find_repeated_spans(keyed_docs: DataFrame, width: int) -> DataFrame:
    fingerprints = bind(
        split("text", "\n"), lambda lines: _fingerprint_windows(lines, width)
    )
    windows = materialize(keyed_docs.select("key", inline(fingerprints)))
    position = struct("key", "start")
    first_occurrences = materialize(
        windows.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    repeated = salted_join(
        windows,
        never_broadcast(first_occurrences),
        _FINGERPRINT_COLUMNS,
        spread_by=["key"],
    )
    spans = materialize(merge_spans(repeated.filter(position > col("first"))))
    drop_materialized(windows)
    drop_materialized(first_occurrences)
    return spans


def remove_repeated_lines(docs: DataFrame, *, window_lines: int = 3) -> DataFrame:
    """Remove every line covered by a repeat occurrence of a window of consecutive lines.

    Lines are split on line feeds and compared exactly. Windows overlap, never cross documents, and
    skip blank lines, which are removed only if they fall inside a removed window. The first
    occurrence is the one with the smallest ``doc_id``, then the earliest line. Repeats within a
    document count, even if they overlap the first occurrence.

    Returns every row with its deduplicated ``text``, ``removed_lines`` (merged half-open spans of
    0-based line numbers) and ``n_removed_lines``. Other columns pass through, unless they have one
    of those two names.

    A null text stays null, and a text with too few lines is unchanged. Null ids sort last. Rows
    that share an id are ordered by a hash of their text; if that also matches, they are treated as
    one document and get the same result. Empty input returns an empty result.
    """
    if window_lines < 1:
        raise ValueError(f"a window needs at least one line, not {window_lines}")
    keyed_docs = set_aside(docs, "doc_id", "text").withColumn("key", row_key())
    spans = col("spans")

    def remove_spans(lines: Column) -> Column:
        segments = between(
            spans, size(lines), lambda start, length: F.slice(lines, start, length)
        )
        return array_join(flatten(segments), "\n")

    deduplicated_text = bind(split("text", "\n"), remove_spans)
    result = (
        keyed_docs.join(
            never_broadcast(_find_repeated_spans(keyed_docs, window_lines)),
            "key",
            "left",
        )
        .withColumn(
            "text", when(spans.isNull(), col("text")).otherwise(deduplicated_text)
        )
        .withColumn("removed_lines", coalesce(spans, array()))
        .withColumn("n_removed_lines", total_length("removed_lines"))
    )
    return restore_columns(result, docs, "removed_lines", "n_removed_lines")
