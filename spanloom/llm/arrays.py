"""Column expressions over the words and lines of a text, all subquadratic in its length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is reused in nested loops."""
    return transform(F.array(value), lambda x: func(x))[0]


def split_words(text: Column) -> Column:
    """Split ``text`` into an ordered array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def index_range(count: Column) -> Column:
    """Return the indices in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    Appending to an array copies it, so this uses stride doubling (a Hillis-Steele scan) instead.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        num_levels = length(F.bin(size(array)))
        return aggregate(index_range(num_levels), array, scan_step)

    return bind(values, scan)
