"""Ancestor resolution for call trees of any depth, including those with missing parents or cycles.

Each regular-sized trace is traversed within a single task. Larger traces use pointer jumping: each
iteration advances a span's pointer to its ancestor's ancestor, so depth d takes about log2(d) joins.
"""

import operator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when
from pyspark.sql.types import BinaryType, BooleanType, IntegerType

from spanloom.calltrees.spans import is_root, with_parent
from spanloom.functions.records import union_all
from spanloom.operators.groups import map_whole_groups, split_off_large_groups
from spanloom.operators.repeats import SPAN_KEYS
from spanloom.operators.skew import lookup_join
from spanloom.shipping import register_pickle_by_value
from spanloom.sources import schemas
from spanloom.sources.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

# SQL operators supported for accumulating an inherited column, mapped to their array equivalents.
_OPERATORS = {"+": operator.add, "||": operator.add, "^": operator.xor}


def _find_parent_indices(spans: pa.Table, traces: np.ndarray) -> np.ndarray:
    """Return the row index of each span's parent, or -1 if it has none."""
    span_ids = spans["span_id"].unique()

    def encode_keys(column: str) -> np.ndarray:
        codes = pc.index_in(spans[column], span_ids).fill_null(len(span_ids)).to_numpy()
        return traces * (len(span_ids) + 1) + codes

    parent_idx = pd.Index(encode_keys("span_id")).get_indexer(
        encode_keys("parent_span_id")
    )
    return np.where(parent_idx == np.arange(len(spans)), -1, parent_idx)


def _resolve_ancestry_locally(
    inherit: str | None, by: str, spans: pa.Table, traces: np.ndarray
) -> pa.Table:
    parent_idx = _find_parent_indices(spans, traces)
    ancestor_idx = np.where(parent_idx < 0, np.arange(len(spans)), parent_idx)
    depth = (parent_idx >= 0).astype(np.int32)
    for _ in range(len(spans).bit_length()):
        depth = depth + depth[ancestor_idx]
        ancestor_idx = ancestor_idx[ancestor_idx]
    is_cyclic = parent_idx[ancestor_idx] >= 0

    if inherit:
        totals = spans[inherit].to_numpy().copy()
        descendant_idx = np.flatnonzero((depth > 0) & ~is_cyclic)
        level_order = descendant_idx[np.argsort(depth[descendant_idx])]
        for level in np.split(
            level_order, np.flatnonzero(np.diff(depth[level_order])) + 1
        ):
            totals[level] = _OPERATORS[by](totals[parent_idx[level]], totals[level])
        column = pa.array(totals, spans[inherit].type, mask=is_cyclic)
        spans = spans.set_column(spans.schema.get_field_index(inherit), inherit, column)

    top_idx = pa.array(ancestor_idx, mask=is_cyclic)
    return (
        spans.append_column("top_span_id", spans["span_id"].take(top_idx))
        .append_column("depth", pa.array(depth, mask=is_cyclic))
        .append_column("rooted", spans["parent_span_id"].is_null().take(top_idx))
    )


def _resolve_ancestry_by_pointer_jumping(
    spans: DataFrame, inherit: str | None, by: str
) -> DataFrame:
    """Resolve ancestry with iterative self-joins.

    While ``rooted`` is null, ``top_span_id`` holds the furthest ancestor reached so far.
    """
    is_top = col("parent").isNull()
    state = with_parent(spans, "span_id").withColumns(
        {
            "top_span_id": coalesce("parent.span_id", "span_id"),
            "depth": (~is_top).cast("int"),
            "rooted": when(is_top, is_root()),
        }
    )
    jump_updates = {
        "top_span_id": col("above.top_span_id"),
        "depth": col("above.depth") + col("depth"),
        "rooted": col("above.rooted"),
    }
    if inherit:
        jump_updates[inherit] = expr(f"above.{inherit} {by} {inherit}")

    resolved = []
    while True:
        state, metrics = materialize_with_metrics(
            state.drop("parent", "above"), spans=count("*"), finished=count("rooted")
        )
        resolved.append(state.where("rooted IS NOT NULL"))
        pending = state.where("rooted IS NULL")
        # Tree depths are contiguous, so if an iteration resolves no spans, the rest are on or below cycles.
        if metrics["finished"] in (0, metrics["spans"]):
            return union_all([*resolved, pending.drop(*jump_updates)])
        ancestors = union_all([*resolved, pending]).select(
            "trace_id",
            col("span_id").alias("top_span_id"),
            struct(*jump_updates).alias("above"),
        )
        state = lookup_join(
            pending, ancestors, ["trace_id", "top_span_id"]
        ).withColumns(jump_updates)


def resolve_ancestry(
    spans: DataFrame, inherit: str | None = None, by: str = "+"
) -> DataFrame:
    """Add each span's topmost ancestor (``top_span_id``), ``depth`` below it and ``rooted`` flag.

    The topmost ancestor is the first one with no parent in ``spans``; ``rooted`` is false if it
    still has a parent ID. The ``inherit`` column must have no nulls and is accumulated from parent
    to child with the operator ``by`` (``+``, ``^`` or ``||``). All of these outputs are null for
    spans on or below a cycle.
    """
    regular, large = split_off_large_groups(spans, ["trace_id"])
    schema = schemas.build_struct(
        regular.schema.toNullable(),
        top_span_id=BinaryType(),
        depth=IntegerType(),
        rooted=BooleanType(),
    )
    resolved = map_whole_groups(
        regular, ["trace_id"], partial(_resolve_ancestry_locally, inherit, by), schema
    )
    return (
        resolved
        if large is None
        else resolved.unionByName(
            _resolve_ancestry_by_pointer_jumping(large, inherit, by)
        )
    )


def add_cyclic_walk_lengths(cyclic_spans: DataFrame) -> DataFrame:
    """Add ``visited`` to spans on or below a cycle.

    It counts the distinct spans reached by following parent links, including the starting span.
    """
    (max_trace_size,) = (
        cyclic_spans.groupBy("trace_id").count().agg(F.max("count")).first()
    )
    jumps = cyclic_spans.selectExpr(
        *SPAN_KEYS, "seq", "parent_span_id AS ahead", "span_id AS least"
    )
    for _ in range((max_trace_size or 0).bit_length()):
        next_jumps = jumps.selectExpr(
            "trace_id", "span_id AS ahead", "struct(ahead, least) AS onward"
        )
        jumps = materialize(
            lookup_join(jumps, next_jumps, ["trace_id", "ahead"]).selectExpr(
                *SPAN_KEYS, "seq", "onward.ahead", "least(least, onward.least) AS least"
            )
        )

    # After more steps than the trace has spans, the jump targets are exactly the spans on cycles,
    # and the minimum span ID seen from each one identifies its cycle.
    jump_targets = jumps.selectExpr("trace_id", "ahead AS span_id").distinct()
    cycle_members = jumps.join(jump_targets, list(SPAN_KEYS), "left_semi")
    cycle_lengths = cycle_members.groupBy("trace_id", "least").agg(
        count("*").alias("length")
    )
    lengths_by_span = lookup_join(
        cycle_members, cycle_lengths, ["trace_id", "least"]
    ).select(*SPAN_KEYS, "length")

    acyclic_spans = cyclic_spans.join(
        lengths_by_span, list(SPAN_KEYS), "left"
    ).withColumns(
        {
            "parent_span_id": expr("if(length IS NULL, parent_span_id, NULL)"),
            "visited": coalesce("length", lit(1)),
        }
    )
    return resolve_ancestry(materialize(acyclic_spans), inherit="visited").select(
        *cyclic_spans.columns, "visited"
    )
