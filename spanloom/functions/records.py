"""Helpers for working with whole records and their array columns."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import forall, sort_array, struct, transform
from pyspark.sql.types import ArrayType, DataType, StructType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return reduce(operator.and_, conditions)


def union_all(parts: Iterable[DataFrame | None]) -> DataFrame:
    """Union ``parts`` by column name, skipping None and filling missing columns with null."""
    dfs = (df for df in parts if df is not None)
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def group_for_collect(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` in order to collect bounded-size groups into arrays.

    Map-side partial aggregation does not shrink arrays, so batch input is repartitioned first.
    """
    return (df if df.isStreaming else df.repartition(*keys)).groupBy(*keys)


def _has_no_nulls(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return all_of(
            _has_no_nulls(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        elements_valid = forall(
            value, lambda x: _has_no_nulls(x, data_type.elementType)
        )
        return value.isNotNull() & elements_valid
    return value.isNotNull()


def is_complete(df: DataFrame) -> Column:
    """Check that a row has no null column, struct field or array element at any depth."""
    return all_of(_has_no_nulls(df[field.name], field.dataType) for field in df.schema)


def stable_sort(array: Column | str, key: Callable[[Column], Column]) -> Column:
    """Sort ``array`` by ``key``, preserving the order of elements with equal keys."""

    def add_sort_key(element: Column, index: Column) -> Column:
        return struct(
            key(element).alias("key"), index.alias("index"), element.alias("element")
        )

    return sort_array(transform(array, add_sort_key))["element"]
