"""Credential detection in text using regex patterns and entropy.

The scan is a single projection of built-in expressions, with no Python UDFs or shuffles.
"""

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    greatest,
    instr,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from spanloom.llm.arrays import bind, index_range, prefix_scan
from spanloom.llm.frames import restore_columns, set_aside, text_or_empty
from spanloom.llm.spans import between


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    The group must end where the match ends.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy threshold for runs of characters from ``alphabet``.

    A run is a secret if any ``window`` consecutive characters have at least ``min_bits`` of entropy
    per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def regex(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


# Values assigned to credential-like names, cloud access key ids, and long lower-case hex strings.
PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# About 99% of windows drawn at random from each alphabet meet its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_alnum", string.ascii_letters + string.digits, 20, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 32, 4.25
    ),
)

# Known false positives of the entropy check.
ALLOW_LIST = (
    r"^[^0-9]*$",  # words, names and paths without a digit
    r"^[^A-Za-z]*$",  # numbers and dates
    r"^(?:[A-Za-z][a-z]{2,}+|[0-9]{1,4}+|[/_-])++$",  # identifiers made of words and numbers
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"(?i)example|placeholder|changeme|dummy|x{6}",  # placeholders in documentation
    r"(?i)abcdefgh|01234567|12345678",  # sequential letters or digits
)

# Sum entropy in fixed point so the sliding window accumulates no rounding error on long strings.
_UNITS_PER_BIT = 2**32


def _find_match_spans(
    text: Column, regex: str, to_span: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``to_span(match, end_offset)`` to each match of ``regex`` and drop null results.

    Spark does not report match offsets, so they are computed from cumulative match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        ends = prefix_scan(lengths, operator.add)
        return array_compact(transform(ends, lambda end, i: to_span(matches[i], end)))

    def build_spans_if_matched(matches: Column) -> Column:
        spans = bind(split(text, regex), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(regex), 0), build_spans_if_matched)


def _make_span(rank: int, secret: Column, end: Column) -> Column:
    start = end - F.length(secret)
    return struct(start.alias("start"), lit(rank).alias("rank"), end.alias("end"))


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any window of ``candidate``.

    A window's entropy is ``log2(w) - sum(n * log2(n)) / w`` over its character counts ``n``.
    Sliding by one character changes two counts, so only two terms of the sum need updating.
    Returns null if ``candidate`` is shorter than the window.
    """
    width = char_class.window
    terms = [round(n * math.log2(max(n, 1)) * _UNITS_PER_BIT) for n in range(width + 1)]
    deltas = lit([curr - prev for prev, curr in zip(terms, terms[1:])]).cast(
        "array<long>"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(codes: Column, acc: Column, i: Column) -> Column:
        incoming = codes[i]
        outgoing = coalesce(get(codes, i - width), lit(-1))
        decrease = when(outgoing >= 0, deltas[acc.counts[outgoing] - 1]).otherwise(0)
        change = when(
            incoming != outgoing, deltas[acc.counts[incoming]] - decrease
        ).otherwise(0)
        counts = transform(
            acc.counts,
            lambda n, code: n
            + (code == incoming).cast("int")
            - (code == outgoing).cast("int"),
        )
        total = acc.total + change
        return make_state(counts, total, when(i >= width - 1, least(acc.least, total)))

    def find_min_sum(codes: Column) -> Column:
        zero_counts = array_repeat(lit(0), len(char_class.alphabet))
        return aggregate(
            index_range(size(codes)),
            make_state(zero_counts, lit(0).cast("long"), lit(None).cast("long")),
            lambda acc, i: slide_window(codes, acc, i),
            lambda acc: acc.least,
        )

    alphabet = lit(char_class.alphabet)
    codes = transform(split(candidate, ""), lambda char: instr(alphabet, char) - 1)
    return math.log2(width) - bind(codes, find_min_sum) / (width * _UNITS_PER_BIT)


def _pattern_spans(
    text: Column, pattern: SecretPattern, rank: int, whole_matches: bool
) -> Column:
    def to_span(match: Column, end: Column) -> Column:
        secret = (
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        span = _make_span(rank, match if whole_matches else secret, end)
        return when(F.length(secret) >= pattern.min_length, span)

    return _find_match_spans(text, pattern.regex, to_span)


def _entropy_spans(
    text: Column, char_class: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    allow_regex = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"

    def to_span(match: Column, end: Column) -> Column:
        is_high_entropy = peak_entropy(match, char_class) >= char_class.min_bits
        return when(
            ~match.rlike(allow_regex) & is_high_entropy, _make_span(rank, match, end)
        )

    return _find_match_spans(text, char_class.regex, to_span)


def _with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with ``spans`` and their running maximum end. Spans must be sorted by start."""
    return bind(
        spans,
        lambda s: bind(prefix_scan(s["end"], greatest), lambda ends: func(s, ends)),
    )


def find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    *,
    whole_matches: bool = False,
) -> Column:
    """Return the ``kind``, ``start`` and exclusive ``end`` of each secret in ``text``.

    Offsets are in code points. Spans are ordered by start, then by kind as listed. All leftmost,
    non-overlapping matches of each of the ``patterns`` are included. A run of one of the
    ``classes`` is added if it meets the entropy threshold, contains no ``allow_list`` match, and
    is not covered by an earlier span.

    A pattern's span covers its secret capture group. With ``whole_matches`` it also includes the
    part of the match before that group, such as the variable name in an assignment.
    """
    span_arrays = [
        _pattern_spans(text, pattern, rank, whole_matches)
        for rank, pattern in enumerate(patterns)
    ] + [
        _entropy_spans(text, char_class, rank, allow_list)
        for rank, char_class in enumerate(classes, len(patterns))
    ]

    def drop_redundant_spans(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span.rank < len(patterns))
                | (i == 0)
                | (span.end > get(max_ends, i - 1))
            )

        return F.filter(spans, should_keep)

    kinds = lit([detector.kind for detector in (*patterns, *classes)])
    return transform(
        _with_running_max_end(sort_array(concat(*span_arrays)), drop_redundant_spans),
        lambda span: struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def redact(text: Column, spans: Column, replacement: str) -> Column:
    """Merge overlapping or adjacent ``spans`` and replace each in ``text`` with ``replacement``."""

    def merge_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def starts_group(i: Column) -> Column:
            return coalesce(
                get(sorted_spans, i)["start"] > get(max_ends, i - 1), lit(True)
            )

        return zip_with(
            F.filter(sorted_spans["start"], lambda _, i: starts_group(i)),
            F.filter(max_ends, lambda _, i: starts_group(i + 1)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    def replace_spans(chars: Column, merged: Column) -> Column:
        def slice_text(start: Column, length: Column) -> Column:
            return array_join(F.slice(chars, start, length), "")

        return array_join(between(merged, size(chars), slice_text), replacement)

    redacted = bind(
        _with_running_max_end(spans, merge_spans),
        lambda merged: bind(
            split(text, ""), lambda chars: replace_spans(chars, merged)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def scan_secrets(
    docs: DataFrame,
    *,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    replacement: str = "[SECRET]",
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets`` (see :func:`find_secret_spans`) and ``redacted_text`` to each document.

    Each row is scanned independently and in full, so ids, duplicate rows and table size do not
    affect the result. A null text has no secrets and stays null. Other columns pass through,
    unless they have one of the two new names.
    """
    spans = find_secret_spans(
        text_or_empty(), patterns, classes, allow_list, whole_matches=whole_matches
    )
    scanned = (
        set_aside(docs, "text")
        .withColumn("secrets", spans)
        .withColumn("redacted_text", redact(col("text"), col("secrets"), replacement))
    )
    return restore_columns(scanned, docs, "secrets", "redacted_text")
