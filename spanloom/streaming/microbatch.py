"""``foreachBatch`` sinks that write several tables per micro-batch, each exactly once."""

import json
import math
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spanloom.settings import STEP_BYTES_PER_CORE
from spanloom.sources import files, scratch
from spanloom.sources.logs import open_log, compute_range_bounds
from spanloom.sources.sinks import append_batch, run_concurrently, write_table
from spanloom.sources.sizes import input_bytes
from spanloom.sources.upserts import UpsertTable
from spanloom.streaming.jobs import LiveJob

_METADATA_FILE = "note.json"
_MAX_STEPS = 999


class MicroBatch:
    """A micro-batch's input ``rows`` and its queued writes, all of which are idempotent.

    Some jobs need logic that Spark's stateful operators cannot express, or that would put a hot
    key in a single task. These jobs **carry** their state to the next micro-batch as a table.
    State alternates between two checkpoint directories: a micro-batch reads one and overwrites the
    other, so a retry sees the same input state and old state never accumulates.

    A backlog may be split into an odd number of steps, which preserves the alternation. A job sees
    each step as a separate micro-batch, and ``position`` orders them across batches.
    """

    def __init__(
        self, rows: DataFrame, batch_id: int, sink: str, checkpoint: str, step: int = 0
    ) -> None:
        self.rows = rows
        self.id = batch_id
        self.position = batch_id * (_MAX_STEPS + 1) + step
        self.spark = rows.sparkSession
        self.checkpoint = checkpoint
        self.writes: list[Callable[[], object]] = []
        self.targets: set[str] = set()
        self._sink = sink
        self._carried_in = f"{checkpoint}/carried/{(batch_id + step + 1) % 2}"
        self._carried_out = f"{checkpoint}/carried/{(batch_id + step) % 2}"
        self._note_out: dict[str, Any] = {}

    @cached_property
    def _note_in(self) -> dict:
        """The state values and state table schemas saved by the previous micro-batch."""
        return (
            files.read_metadata(self.spark, f"{self._carried_in}/{_METADATA_FILE}")
            if self.position
            else {}
        )

    def write(self, target: str, write_fn: Callable[[int], object]) -> None:
        """Queue ``write_fn(position)``, which must write to directory ``target`` idempotently."""
        self.targets.add(target)
        self.writes.append(partial(write_fn, self.position))

    def append(
        self, name: str, rows: DataFrame, *, compression: str | None = None
    ) -> None:
        """Append ``rows`` to the sink's log ``name``."""
        log_path = f"{self._sink}/{name}"
        self.write(
            log_path, partial(append_batch, rows, log_path, compression=compression)
        )

    def upsert(self, table: UpsertTable, changes: DataFrame) -> None:
        """Merge ``changes``, one row per key, into ``table``."""
        self.write(table.path, partial(table.merge, changes, combined=True))

    def carry(self, name: str, rows: DataFrame) -> None:
        """Save ``rows`` as a state table for the next micro-batch only."""
        self.writes.append(partial(write_table, rows, f"{self._carried_out}/{name}"))
        self._note_out[name] = rows.schema.toDDL()

    def carried(self, name: str) -> DataFrame | None:
        """Return the state table saved by the previous micro-batch, or None if there is none."""
        if name not in self._note_in:
            return None
        return self.spark.read.schema(self._note_in[name]).parquet(
            f"{self._carried_in}/{name}"
        )

    def carry_value(self, name: str, value: Any) -> None:
        """Save a small JSON-serializable value for the next micro-batch, like :meth:`carry`."""
        self._note_out[name] = value

    def carried_value(self, name: str, default: Any = None) -> Any:
        """Return the value saved by the previous micro-batch, or ``default``."""
        return self._note_in.get(name, default)

    def insist_on(self, name: str, setting: object) -> None:
        """Raise if a setting that the stored data depends on has changed since earlier runs."""
        if (previous := self.carried_value(name, repr(setting))) != repr(setting):
            raise ValueError(
                f"this job began with {name} {previous} and cannot change to {setting}"
            )
        self.carry_value(name, repr(setting))

    def decide(self, name: str, compute_fn: Callable[[], Any]) -> Any:
        """Return the result of ``compute_fn``, persisted for reuse if this batch is retried."""
        decision_path = f"{self.checkpoint}/decisions/{name}.json"
        if files.exists(self.spark, decision_path):
            # A truncated file is safe to ignore because its value was never used.
            with suppress(json.JSONDecodeError):
                previous = files.read_metadata(self.spark, decision_path)
                if previous["position"] == self.position:
                    return previous["value"]
        value = compute_fn()
        files.write_metadata(
            self.spark, decision_path, {"position": self.position, "value": value}
        )
        return value

    def commit(self) -> None:
        """Run the queued writes concurrently, then persist the state metadata."""
        run_concurrently(self.spark, self.writes)
        if self._note_out:
            files.write_metadata(
                self.spark, f"{self._carried_out}/{_METADATA_FILE}", self._note_out
            )


def _bind_to_checkpoint(spark: SparkSession, path: str, query_id: str) -> None:
    """Bind a directory to one checkpoint, since another's batches would look already committed."""
    marker = f"_writer-{query_id}"
    if any(
        not existing.endswith(marker)
        for existing in files.glob(spark, f"{path}/_writer-*")
    ):
        raise ValueError(
            f"{path} belongs to another checkpoint: resume that, or use a new sink"
        )
    files.make_folder(spark, f"{path}/{marker}")


def _compute_step_bounds(rows: DataFrame) -> list[int]:
    """Return the inclusive upper ``seq`` bound of each step but the last; empty if one suffices."""
    spark = rows.sparkSession
    size_bytes = input_bytes(rows)
    step_bytes = STEP_BYTES_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism
    if not step_bytes < size_bytes < math.inf:
        return []
    bounds = compute_range_bounds(
        rows, col("seq"), min(math.ceil(size_bytes / step_bytes) | 1, _MAX_STEPS)
    )[:-1]
    return bounds[len(bounds) % 2 :]


def _split_into_steps(rows: DataFrame, bounds: list[int]) -> Iterator[DataFrame]:
    spark = rows.sparkSession
    staging_dir = f"{scratch.new_folder(spark)}/steps"
    exceeds_bounds = ", ".join(f"seq > {bound}L" for bound in bounds)
    step = expr(f"array_position(array({exceeds_bounds}, false), false) - 1")
    rows.withColumn("step", step).write.partitionBy("step").parquet(staging_dir)
    for index in range(len(bounds) + 1):
        yield spark.read.schema(rows.schema).parquet(
            open_log(spark, f"{staging_dir}/step={index}")
        )


def foreach_batch(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    process_batch: Callable[[MicroBatch], None],
    *,
    stateful_mode: str | None = None,
    in_steps: bool = False,
) -> LiveJob:
    """Build a job that calls ``process_batch`` on every micro-batch of ``stream``.

    For a stream with stateful operators, pass their output mode as ``stateful_mode``. Each
    micro-batch is then fully materialized once, which the state store requires even if there is
    nothing left to write.

    With ``in_steps``, a large backlog is processed in ranges of ``seq``. Each step is committed as
    it finishes, and a restart resumes after the last committed step.
    """
    bindings: set[tuple[str, str]] = set()

    def process_and_commit(batch: MicroBatch) -> None:
        query_id = files.read_metadata(batch.spark, f"{checkpoint}/metadata")["id"]
        with scratch.scope(batch.spark):
            process_batch(batch)
            for binding in {(target, query_id) for target in batch.targets} - bindings:
                _bind_to_checkpoint(batch.spark, *binding)
                bindings.add(binding)
            batch.commit()

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        with scratch.scope(spark):
            batch_df = scratch.materialize(rows) if stateful_mode else rows
            full_batch = MicroBatch(batch_df, batch_id, sink, checkpoint)
            bounds = (
                full_batch.decide("steps", partial(_compute_step_bounds, batch_df))
                if in_steps
                else []
            )
            for step, step_df in enumerate(
                _split_into_steps(batch_df, bounds) if bounds else [batch_df]
            ):
                batch = MicroBatch(step_df, batch_id, sink, checkpoint, step)
                commit_marker = f"{checkpoint}/steps/{batch.position}"
                if not files.exists(spark, commit_marker):
                    process_and_commit(batch)
                if step < len(bounds):
                    files.make_folder(spark, commit_marker)

    writer = stream.writeStream.outputMode(stateful_mode or "append").foreachBatch(
        run_batch
    )
    return LiveJob(writer.option("checkpointLocation", checkpoint))
