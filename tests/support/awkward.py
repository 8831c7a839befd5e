"""Generate a small synthetic dataset covering the edge cases the table schemas allow.

It includes nulls at every nesting level, duplicate and modified redeliveries, timestamps before
the epoch and on window boundaries, names containing delimiters, cycles, a deep call chain, corrupt
payloads, one skewed trace with a third of the rows, and unsorted files.
"""

import random
from pathlib import Path

from spanloom.sources.logs import table_path
from tests.support.rows import (
    MS,
    append_file,
    ms_to_datetime,
    raw_span,
    span,
    start_time,
)
from tests.support.wire import encode_batch

BEGIN_MS = 20_000 * 86_400_000 - 150_000
OPERATIONS = [
    "a.Store.get",
    "a.STORE.get",
    "a..b",
    "a.b",
    "a;b",
    "a\tb\n",
    "",
    "é",
    "é",
    "1:a",
]
HOSTS = ["h1", "h2", "H1", ""]
APPS = ["shop", "shop ", "bank", ""]


def _build_log(rng: random.Random, arrivals: list[tuple[int, dict]]) -> list[dict]:
    """Build an ordered log from ``(append_ms, record)`` pairs, adding duplicate deliveries."""
    delays_ms = [0, 1, 30_000, 30_001, 60_000, 60_001]
    duplicates = rng.choices(arrivals, k=len(arrivals) // 8)
    redeliveries = [(ms + rng.choice(delays_ms), record) for ms, record in duplicates]
    seq, log = -500, []
    for ms, record in sorted(arrivals + redeliveries, key=lambda pair: pair[0]):
        seq += rng.choice([1, 1, 1, 7, 10**9])
        log.append({**record, "seq": seq, "append_time": ms_to_datetime(ms)})
    return log


def _inject_nulls(rng: random.Random, record: dict, probability: float) -> dict:
    """With the given probability, return a copy with one column or timestamp field set to null."""
    if rng.random() >= probability:
        return record
    column = rng.choice([name for name in record if name not in ("seq", "append_time")])
    if column.endswith("_time") and record[column] and rng.random() < 0.6:
        return {
            **record,
            column: {**record[column], rng.choice(list(record[column])): None},
        }
    return {**record, column: None}


def _generate_span(
    rng: random.Random, trace_id: str, start_ms: int, operations: list[str]
) -> dict:
    return span(
        trace_id,
        rng.choice(operations),
        start_ms * MS + rng.choice([0, 0, -1, 13, 999_999]),
        start_ms + rng.choice([-3, 0, 1, 2, 2, 3, 5, 60, 1_500, 70_000]),
        span_id=f"{rng.randrange(4_000):x}",
        request_count=rng.choice([1, 1, 1, 0, 7]),
        hostname=rng.choices(HOSTS, [12, 2, 1, 1])[0],
        app_name=rng.choices(APPS, [12, 1, 2, 1])[0],
    )


def _generate_span_log(rng: random.Random) -> list[dict]:
    arrivals = [
        (BEGIN_MS + index, _generate_span(rng, "early", start_ms, OPERATIONS))
        for index, start_ms in enumerate([-9_000, -8_000, -1, -9_500, 0, 1])
    ]
    for trace_num in range(90):
        trace_id = f"{trace_num:x}" if trace_num else ""
        base_ms = BEGIN_MS + 20_000 * rng.randrange(1, 15)
        operations = (
            rng.sample(OPERATIONS[: rng.choice([2, 10])], 2) * 3
            + OPERATIONS[: trace_num % 4]
        )
        for _ in range(rng.choice([1, 1, 2, 5, 12])):
            start_ms = base_ms + rng.choice(
                [0, 0, 1, 500, 3_999, 4_000, 4_001, 6_000, 8_002]
            )
            record = _generate_span(
                rng, trace_id, 0 if rng.random() < 0.01 else start_ms, operations
            )
            arrivals.append(
                (start_ms + rng.choice([5, 5, 5, 900, 2_500, 90_000]), record)
            )
    for _ in range(len(arrivals) // 2):
        start_ms = BEGIN_MS + 50_001 + rng.randrange(3_900)
        arrivals.append(
            (
                start_ms + rng.randrange(900),
                _generate_span(rng, "hot", start_ms, OPERATIONS),
            )
        )

    log = _build_log(rng, arrivals)
    for record in rng.sample(log, 30):
        record["end_ms"] += 1
    return [_inject_nulls(rng, record, 0.06) for record in log]


def _generate_raw_spans(rng: random.Random) -> list[dict]:
    arrivals = []

    def add_span(
        trace_num: int,
        span_num: int,
        parent_num: int | None,
        start: int,
        end: int,
        **fields,
    ) -> None:
        base_ms = BEGIN_MS + 7_000 * trace_num
        all_attributes = {
            "method_fqn": rng.choice([*OPERATIONS, None]),
            rng.choice(["host"] * 8 + ["host_name", "Host"]): rng.choice(
                [*HOSTS, None]
            ),
            "application_name": rng.choice([*APPS, None]),
            "host_name": rng.choice(HOSTS),
            "application_pid": rng.choice(["1", "1", "2", ""]),
            "landscape_token": "tenant",
            "host_ip": rng.choice(["192.0.2.1", "192.0.2.2", None]),
        }
        attributes = {
            key: value for key, value in all_attributes.items() if rng.random() < 0.93
        }
        fields = {
            "attributes": attributes,
            "status_code": rng.choice([None, 0, 2, 2]),
            **fields,
        }
        times = (base_ms * MS + start, base_ms * MS + end)
        delay_ms = rng.choice([0, 0, 3, 30_000, 30_001])
        arrivals.append(
            (
                base_ms + delay_ms,
                raw_span(trace_num, span_num, parent_num, *times, **fields),
            )
        )

    for trace_num in range(4, 40):
        bounds = {None: (0, 1_000)}
        for span_num in range(rng.randrange(1, 12)):
            parent_num = rng.choice(list(bounds)[-4:])
            low, high = bounds[parent_num]
            bounds[span_num] = sorted(
                rng.randrange(low - 50, high + 51, 50) for _ in range(2)
            )
            parent_num = rng.choices([parent_num, span_num, 99], [20, 1, 1])[0]
            add_span(
                trace_num,
                span_num,
                parent_num,
                *bounds[span_num][:: rng.choice([1] * 15 + [-1])],
            )
    for span_num in range(11):
        add_span(
            1,
            span_num,
            span_num - 1 if span_num else None,
            span_num,
            100 - span_num,
            status_code=2,
        )
    for span_num, parent_num in enumerate([1, 2, 0, 0, 3, 4, 1, 8, 7]):
        add_span(2, span_num, parent_num, 0, 10, status_code=2)
    add_span(3, 0, None, 0, 1_000)
    for span_num in range(1, len(arrivals) // 2):
        start = rng.randrange(0, 1_000, 10)
        add_span(3, span_num, 0, start, start + rng.randrange(10, 300, 10))
    for malformed_id in (b"", b"short", bytes(range(17))):
        add_span(4, 50, None, 0, 1, trace_id=malformed_id)
        add_span(4, 51, None, 0, 1, span_id=malformed_id, parent_span_id=b"")

    fixed_trace_ids = {trace_num.to_bytes(16, "big") for trace_num in (1, 2, 3)}
    return [
        (
            record
            if record["trace_id"] in fixed_trace_ids
            else _inject_nulls(rng, record, 0.1)
        )
        for record in _build_log(rng, arrivals)
    ]


def _generate_span_batches(rng: random.Random, raw_spans: list[dict]) -> list[dict]:
    payloads = [
        encode_batch(raw_spans[offset : offset + 9])
        for offset in range(0, len(raw_spans), 9)
    ]
    for corrupt_payload in (None, b"", b"", b"\xff\xff", payloads[0][:-1]):
        payloads.insert(rng.randrange(len(payloads)), corrupt_payload)
    return _build_log(
        rng,
        [(BEGIN_MS + ms, {"payload": payload}) for ms, payload in enumerate(payloads)],
    )


def _generate_trace_log(rng: random.Random) -> list[dict]:
    """Generate records with both ``start_time`` and ``start_ns`` to fit either trace log schema."""
    arrivals = []
    for index in range(120):
        start_ms = rng.choice([-1, BEGIN_MS, BEGIN_MS + 1_000, BEGIN_MS + 160_000])
        spans = [
            _generate_span(
                rng, rng.choice("aab"), start_ms + rng.randrange(3), OPERATIONS[:2]
            )
            for _ in range(rng.randrange(4))
        ]
        for span_record in spans:
            span_record["start_ns"] = sum(
                map(int.__mul__, span_record["start_time"].values(), (10**9, 1))
            )
        record = {
            "trace_id": rng.choice("abcd"),
            "start_ns": start_ms * MS + 7,
            "start_time": start_time(start_ms * MS + 7),
            "end_ms": start_ms + 9,
            "duration_ns": rng.choice([9 * MS - 7, -5]),
            "overall_request_count": 1,
            "trace_count": rng.randrange(1, 4),
            "span_list": [
                None if rng.random() < 0.02 else _inject_nulls(rng, span_record, 0.05)
                for span_record in spans
            ],
        }
        arrivals.append((BEGIN_MS + index, record))
    return _build_log(rng, arrivals)


def write_edge_case_data(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    raw_spans = _generate_raw_spans(rng)
    tables = {
        "span_log": _generate_span_log(rng),
        "raw_spans": raw_spans,
        "span_batches": _generate_span_batches(rng, raw_spans),
        "trace_log": _generate_trace_log(rng),
        "flat_trace_log": _generate_trace_log(rng),
        "trace_reviews": [
            {
                "trace_id": f"{rng.randrange(100):x}",
                "review_time": rng.choice(
                    [None, ms_to_datetime(BEGIN_MS), ms_to_datetime(BEGIN_MS + 60_000)]
                ),
                "degraded": rng.choice([True, False, False, None]),
            }
            for _ in range(150)
        ],
    }
    for table, records in tables.items():
        shuffled = rng.sample(records, len(records))
        for file_records in (shuffled[::2], shuffled[1::2]):
            append_file(Path(table_path(str(data_dir), table)), table, file_records)
    return str(data_dir)
