"""Brute-force reference implementations used to verify the library's results."""

from collections import defaultdict
from itertools import groupby

from tests.support.rows import MS, SECOND
from tests.support.wire import decode_batch

CALL_KEY = ("operation_name", "hostname", "app_name")


def group_rows(rows: list[dict], *keys: str) -> list[list[dict]]:
    """Group rows by key in order of first appearance, preserving row order within each group."""
    group_indices: dict[tuple, int] = {}

    def get_group_index(row: dict) -> int:
        return group_indices.setdefault(
            tuple(row[key] for key in keys), len(group_indices)
        )

    return [
        list(group)
        for _, group in groupby(sorted(rows, key=get_group_index), key=get_group_index)
    ]


def to_nanoseconds(timestamp: dict | None) -> int | None:
    seconds, nanos = (timestamp or {"seconds": None, "nanos": None}).values()
    return None if None in (seconds, nanos) else seconds * SECOND + nanos


def filter_complete_spans(records: list[dict]) -> list[dict]:
    spans = [
        {**record, "start_ns": to_nanoseconds(record["start_time"])}
        for record in records
    ]
    return [span for span in spans if None not in span.values()]


def translate(batches: list[dict], host_key: str = "host") -> list[dict]:
    """Decode batches into typed spans, with fields in the translation queries' column order."""
    spans = []
    for batch in batches:
        for index, raw in enumerate(decode_batch(batch["payload"]) or []):
            required_keys = ("method_fqn", host_key, "application_name")
            has_ids = len(raw["trace_id"]) >= 16 and len(raw["span_id"]) >= 8
            if has_ids and set(required_keys) <= set(raw["attributes"]):
                operation, host, app = (
                    raw["attributes"][key] or "" for key in required_keys
                )
                start_ns = to_nanoseconds(raw["start_time"]) or 0
                end_ms = (to_nanoseconds(raw["end_time"]) or 0) // MS
                spans.append(
                    {
                        "seq": batch["seq"],
                        "span_index": index,
                        "trace_id": raw["trace_id"][:16].hex(),
                        "span_id": raw["span_id"][:8].hex(),
                        "start_ns": start_ns,
                        "end_ms": end_ms,
                        "duration_ms": end_ms - start_ns // MS,
                        "operation_name": operation,
                        "request_count": 1,
                        "hostname": host,
                        "app_name": app,
                    }
                )
    return spans


def drop_late_spans(
    spans: list[dict], window_size_ms: int = 4_000, grace_ms: int = 2_000
) -> list[dict]:
    accepted_spans, stream_time_ms = [], float("-inf")
    for span in spans:
        window_ms = span["start_ns"] // MS // window_size_ms * window_size_ms
        if stream_time_ms < window_ms + window_size_ms + grace_ms:
            accepted_spans.append({**span, "window_ms": window_ms})
        stream_time_ms = max(stream_time_ms, span["start_ns"] // MS)
    return accepted_spans


def _time_bounds(rows: list[dict]) -> dict:
    return {
        "start_ns": min(row["start_ns"] for row in rows),
        "end_ms": max(row["end_ms"] for row in rows),
    }


def _build_fragment(spans: list[dict]) -> dict:
    calls = [
        {
            **group[0],
            **_time_bounds(group),
            "request_count": group[0]["request_count"] + len(group) - 1,
        }
        for group in group_rows(spans, "operation_name")
    ]
    bounds = _time_bounds(spans)
    return {
        **spans[-1],
        **bounds,
        "duration_ns": bounds["end_ms"] * MS - bounds["start_ns"],
        "shape": tuple(tuple(call[name] for name in CALL_KEY) for call in calls),
        "calls": sorted(calls, key=lambda call: call["start_ns"]),
    }


def _reduce_fragments(fragments: list[dict]) -> dict:
    first_fields = {name: fragments[0][name] for name in ("trace_id", "duration_ns")}
    return {
        **fragments[-1],
        **first_fields,
        **_time_bounds(fragments),
        "trace_count": len(fragments),
    }


def _sort_by_arrival(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["seq"], row.get("span_index", 0)))


def _prefixes(groups: list[list[dict]]) -> list[list[dict]]:
    return [group[: i + 1] for group in groups for i in range(len(group))]


def reduced_traces(accepted_spans: list[dict]) -> list[dict]:
    fragments = _sort_by_arrival(
        [
            _build_fragment(s)
            for s in group_rows(accepted_spans, "window_ms", "trace_id")
        ]
    )
    return [
        _reduce_fragments(group)
        for group in group_rows(fragments, "window_ms", "shape")
    ]


def reduced_updates(accepted_spans: list[dict]) -> list[dict]:
    states = [
        _build_fragment(spans)
        for spans in _prefixes(group_rows(accepted_spans, "window_ms", "trace_id"))
    ]
    groups = group_rows(_sort_by_arrival(states), "window_ms", "shape")
    return _sort_by_arrival([_reduce_fragments(prefix) for prefix in _prefixes(groups)])


def flatten_trace(trace: dict, span_fields: tuple[str, ...]) -> tuple:
    """Flatten a reduced trace into the queries' output row format."""
    spans = ",".join(
        ":".join(str(call[name]) for name in span_fields) for call in trace["calls"]
    )
    columns = (
        "window_ms",
        "trace_id",
        "start_ns",
        "end_ms",
        "duration_ns",
        "trace_count",
    )
    return (*(trace[name] for name in columns), spans)


def update_summaries(batches: list[dict]) -> list[tuple]:
    """Return the expected report row for each update produced by the collector batches."""
    columns = ("seq", "span_index", "window_ms", "trace_id")
    return [
        (
            *(update[name] for name in columns),
            len(update["calls"]),
            update["trace_count"],
        )
        for update in reduced_updates(drop_late_spans(translate(batches)))
    ]


def group_traces_by_pattern(spans: list[dict]) -> dict[frozenset, list[str]]:
    trace_ids_by_pattern = defaultdict(list)
    for trace in group_rows(spans, "trace_id"):
        trace_ids_by_pattern[
            frozenset(span["operation_name"] for span in trace)
        ].append(trace[0]["trace_id"])
    return dict(trace_ids_by_pattern)


def build_call_trees(raw_spans: list[dict], *, timed: bool = False) -> list[dict]:
    """Deduplicate spans, keeping the first delivery, and link each to its ``parent`` (or None)."""
    spans = {}
    for raw in raw_spans:
        attributes = dict(raw["attributes"] or ())
        span = {
            **raw,
            "start_ns": to_nanoseconds(raw["start_time"]),
            "end_ns": to_nanoseconds(raw["end_time"]),
            "operation": attributes.get("method_fqn") or "",
            "host": (
                attributes.get("host_name")
                if attributes.get("host") is None
                else attributes["host"]
            ),
        }
        has_times = None not in (span["start_ns"], span["end_ns"])
        if raw["trace_id"] and raw["span_id"] and (has_times or not timed):
            spans.setdefault((raw["trace_id"], raw["span_id"]), span)
    for span in spans.values():
        parent = spans.get((span["trace_id"], span["parent_span_id"]))
        span["parent"] = None if parent is span else parent
    return list(spans.values())


def shortest_hops(edges: list[tuple]) -> list[tuple]:
    """Return ``(source, target, hops)`` for shortest paths between distinct nodes, using BFS."""
    adjacency, path_lengths = defaultdict(set), []
    for source, target in edges:
        adjacency[source].add(target)
    for source in list(adjacency):
        hops, queue = {source: 0}, [source]
        for node in queue:
            for target in adjacency[node].difference(hops):
                hops[target] = hops[node] + 1
                queue.append(target)
        path_lengths += [(source, target, hops[target]) for target in queue[1:]]
    return path_lengths


def connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for edge in edges for node in edge}
    for source, target, _ in shortest_hops([*edges, *(edge[::-1] for edge in edges)]):
        component_ids[source] = min(component_ids[source], target)
    return component_ids
