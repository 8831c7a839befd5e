"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss, and gives Spark accurate size stats.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from spanloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spanloom-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Create a shared temp directory, deleted when its :func:`scope` ends or else on Spark exit."""
    path = f"{_shared_root(spark)}/spanloom-{uuid.uuid4().hex}"
    files.make_folder(spark, path)
    scope_folders = _scoped_folders.get()
    if scope_folders is None:
        files.remove_own(spark, path, at_exit=True)
    else:
        scope_folders.append(path)
    return path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            files.remove_own(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so they are computed only once."""
    folder = new_folder(rows.sparkSession)
    rows.write.mode("append").parquet(folder)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return ``aggregates`` observed in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def drop_materialized(materialized_df: DataFrame) -> None:
    """Delete the files of a table from :func:`materialize`. It must not be read afterwards."""
    files.remove_own(materialized_df.sparkSession, _table_folders.pop(materialized_df))
