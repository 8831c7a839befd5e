"""Upserts into plain Parquet directories, for clusters with no table format supporting ``MERGE``.

Each load rewrites only the affected partitions, to ``load=N/part=P``, and commits with a single
rename. The table consists of the latest version of each partition. N is the log position or
micro-batch id that the load reached, so data and progress are always committed together.
"""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from spanloom.functions.time import MINUTE_MS, floor_to
from spanloom.sources import files, scratch
from spanloom.sources.sinks import append_batch, list_batch_folders, publish_atomically

DEFAULT_PARTITION_MS = 15 * MINUTE_MS

_FOLDER_PATTERN = re.compile(r"load=(-?\d+)(?:/part=(-?\d+))?$")


@dataclass
class UpsertTable:
    """A single-writer Parquet table that supports upserts.

    ``partition`` computes each row's integer partition id. ``combine`` merges existing and new
    rows into one row per key.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: Column
    combine: Callable[[DataFrame], DataFrame]
    _own_copies: dict[int, set[int]] = field(default_factory=dict, init=False)

    def _numbers(self, pattern: str) -> list[tuple[int, ...]]:
        """Parse the load and partition ids of the directories matching ``pattern``, oldest first."""
        matches = map(
            _FOLDER_PATTERN.search, files.glob(self.spark, f"{self.path}/{pattern}")
        )
        return sorted(
            tuple(map(int, filter(None, match.groups()))) for match in matches
        )

    def _current_loads(self) -> dict[int, int]:
        """Map each partition to the load that holds its latest version."""
        return {part: load_id for load_id, part in self._numbers("load=*/part=*")}

    def folder(self, load_id: int, part: int) -> str:
        """Return the path of a partition within a load."""
        return f"{self.path}/load={load_id}/part={part}"

    def position(self) -> int | None:
        """Return the last committed position, or None before the first load."""
        return max((load_id for (load_id,) in self._numbers("load=*")), default=None)

    def read(
        self, partition_filter: Callable[[int], bool] = lambda part: True
    ) -> DataFrame:
        """Read the table, optionally pruned to the partitions matching ``partition_filter``."""
        current_loads = self._current_loads().items()
        folders = [
            self.folder(load_id, part)
            for part, load_id in current_loads
            if partition_filter(part)
        ]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def superseded_folders(self) -> list[str]:
        """List superseded partition versions. Those from earlier runs are left to a retention job."""
        current_loads = self._current_loads()
        versions = self._numbers("load=*/part=*")
        return [
            self.folder(load_id, part)
            for load_id, part in versions
            if load_id < current_loads.get(part, load_id)
        ]

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition ids of the rows in ``df``."""
        return set(df.agg(collect_set(self.partition)).first()[0])

    def merge(
        self, changes: DataFrame, position: int, *, combined: bool = False
    ) -> None:
        """Upsert ``changes`` into the table. No-op if ``position`` is already committed.

        By default, ``changes`` are read twice. If they are already ``combined`` to one row per
        key, they have been through a shuffle and are computed only once.
        """
        committed_position = self.position()
        if committed_position is None:
            self.replace((), changes if combined else self.combine(changes), position)
        elif committed_position < position:
            with scratch.scope(self.spark):
                changes = scratch.materialize(changes) if combined else changes
                affected_parts = self.partitions_of(changes)
                existing_df = self.read(lambda part: part in affected_parts)
                merged_df = self.combine(
                    existing_df.unionByName(changes.select(*existing_df.columns))
                )
                self.replace(affected_parts, merged_df, position)

    def replace(
        self, partitions: Collection[int], df: DataFrame, position: int
    ) -> None:
        """Overwrite ``partitions``, and any other partitions present in ``df``, with ``df``."""
        partitioned_df = df.select(
            *StructType.fromDDL(self.schema).names, self.partition.alias("part")
        )

        def write(staging_dir: str) -> None:
            partitioned_df.hint("rebalance", "part").write.partitionBy("part").parquet(
                staging_dir
            )
            for part in partitions:
                files.make_folder(self.spark, f"{staging_dir}/part={part}")

        self._remove_own_superseded()
        if publish_atomically(self.spark, self.path, f"load={position}", write):
            new_versions = self._numbers(f"load={position}/part=*")
            self._own_copies[position] = {part for _, part in new_versions}

    def _remove_own_superseded(self) -> None:
        """Delete the partition versions that this writer created and has since replaced.

        Cleanup is deferred by one load, so that readers that already listed the table can finish.
        """
        replaced_parts: set[int] = set()
        for age, (load_id, parts) in enumerate(
            sorted(self._own_copies.items(), reverse=True)
        ):
            if age and parts <= replaced_parts:
                files.remove_own(self.spark, f"{self.path}/load={load_id}")
                del self._own_copies[load_id]
                continue
            for part in parts & replaced_parts:
                files.remove_own(self.spark, self.folder(load_id, part))
            self._own_copies[load_id] = parts - replaced_parts
            replaced_parts |= parts


class FinalizingTable:
    """A table whose rows are updated for a short time and then become immutable.

    Final rows are appended once to ``final``. Each load rewrites only ``open``, so its cost depends
    on the incoming and open rows rather than the table size. ``combine`` merges rows into one row
    per key; without it, each load overwrites all open rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.path = path
        self._final = f"{path}/final"
        self._open = UpsertTable(spark, f"{path}/open", schema, lit(0), lambda df: df)
        self._combine = combine

    def merge(self, changes: DataFrame, is_final: Column, position: int) -> None:
        """Merge ``changes`` (one row per key) into the open rows, unless already committed."""
        committed_position = self._open.position()
        existing_df = self._open.read()
        if committed_position is not None and committed_position >= position:
            return
        df = changes.select(*existing_df.columns)
        with scratch.scope(self._open.spark):
            if self._combine and committed_position is not None:
                df = self._combine(df.unionByName(existing_df))
            df = scratch.materialize(df)
            append_batch(df.filter(is_final), self._final, position)
            self._open.replace({0}, df.filter(~is_final), position)

    def read(self) -> DataFrame:
        """Read the table as of its last committed load."""
        spark = self._open.spark
        position = self._open.position()
        folders = []
        if position is not None:
            folders = [
                self._open.folder(position, 0),
                *list_batch_folders(spark, self._final, position),
            ]
        return spark.read.schema(self._open.schema).parquet(*folders)


def partition_by_period(time_ms: str, period_ms: int = DEFAULT_PARTITION_MS) -> Column:
    """Partition by event time, so that a load mostly rewrites recent partitions."""
    return floor_to(time_ms, period_ms)
