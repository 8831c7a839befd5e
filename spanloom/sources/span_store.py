"""Parquet store of span records, partitioned by arrival hour, that supports appends and pruning.

Directory ``load=P.R/hour_ms=H`` holds records for hour H from the log up to position P. Revision R
is 0 for an append. A later revision supersedes all earlier data for the hours it contains. Both
are committed with a single rename, so an interrupted write leaves the store unchanged.
"""

import re
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from spanloom.functions.time import HOUR_MS, floor_to
from spanloom.sources import files, schemas
from spanloom.sources.layouts import with_default_span_index
from spanloom.sources.sinks import publish_atomically

_RECORD_SCHEMA = schemas.with_span_index(schemas.SPAN_LOG)
_FOLDER_PATTERN = re.compile(r"load=(-?\d+)\.(\d+)/hour_ms=(-?\d+)$")


class HourFolder(NamedTuple):
    """An hourly partition of one load. Instances sort from the oldest load to the newest."""

    position: int
    revision: int
    hour_ms: int


def _hour_ms() -> Column:
    return floor_to(unix_millis("append_time"), HOUR_MS).alias("hour_ms")


class SpanStore:
    """A single-writer span store rooted at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._own: set[HourFolder] = set()

    def _folders(self, load_id: str = "*") -> list[HourFolder]:
        matches = map(
            _FOLDER_PATTERN.search,
            files.glob(self.spark, f"{self.path}/load={load_id}/hour_ms=*"),
        )
        return sorted(HourFolder(*map(int, match.groups())) for match in matches)

    def path_of(self, folder: HourFolder) -> str:
        """Return the full path of ``folder``."""
        return f"{self.path}/load={folder.position}.{folder.revision}/hour_ms={folder.hour_ms}"

    def current(self) -> list[HourFolder]:
        """List the directories in the current snapshot, oldest first."""
        folders = self._folders()
        latest_rewrites = {
            folder.hour_ms: folder for folder in folders if folder.revision
        }
        return [
            folder
            for folder in folders
            if folder >= latest_rewrites.get(folder.hour_ms, folder)
        ]

    def superseded(self) -> list[HourFolder]:
        """List the directories replaced by a later revision, which new readers don't need."""
        return sorted(set(self._folders()) - set(self.current()))

    def position(self) -> int | None:
        """Return the highest ``seq`` ever appended, or None before the first append."""
        return max((folder.position for folder in self._folders()), default=None)

    def read(self, folders: Iterable[HourFolder] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given ``folders``, with an ``hour_ms`` column."""
        paths = map(self.path_of, self.current() if folders is None else folders)
        return (
            self.spark.read.schema(_RECORD_SCHEMA)
            .parquet(*paths)
            .select(*_RECORD_SCHEMA.names, _hour_ms())
        )

    def append(self, records: DataFrame, position: int) -> None:
        """Append the log's ``records`` up to ``position``. No-op if that load already exists."""
        self._publish(with_default_span_index(records), f"{position}.0", ())

    def replace(
        self, hours: Collection[int], records: DataFrame, latest_folder: HourFolder
    ) -> None:
        """Overwrite ``hours`` with ``records``, superseding their loads up to ``latest_folder``.

        Replaced directories are deleted if this instance wrote them. Others stay :meth:`superseded`.
        """
        self._publish(
            records, f"{latest_folder.position}.{latest_folder.revision + 1}", hours
        )
        for folder in self._own.intersection(self.superseded()):
            files.remove_own(self.spark, self.path_of(folder))
            self._own.remove(folder)

    def _publish(
        self, records: DataFrame, load_id: str, hours: Collection[int]
    ) -> None:
        partitioned_df = records.select(*_RECORD_SCHEMA.names, _hour_ms()).hint(
            "rebalance", "hour_ms"
        )

        def write(staging_dir: str) -> None:
            partitioned_df.write.partitionBy("hour_ms").parquet(staging_dir)
            # An hour with no rows left still needs an empty directory to supersede older ones.
            for hour_ms in hours:
                files.make_folder(self.spark, f"{staging_dir}/hour_ms={hour_ms}")

        if publish_atomically(self.spark, self.path, f"load={load_id}", write):
            self._own.update(self._folders(load_id))
