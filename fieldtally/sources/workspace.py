"""Intermediate storage in the shared ``spark.checkpoint.dir``, which survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from fieldtally.sources.paths import RunOwnedFolder, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHECKPOINT_DIR_LOCK = Lock()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def loop_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame as a Parquet table, deleted on exit.

    A checkpoint retains its plan's size estimate. In iterative joins, these estimates multiply
    until query planning takes hours, whereas a written table reports its actual size. Shuffle files
    are cleaned up after each write, so only one iteration's shuffle data is on disk at a time.
    """
    temp_dir = RunOwnedFolder(SharedPath(spark, _get_checkpoint_dir(spark)), "loop")
    table_ids = count()

    def write_temp_table(rows: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{next(table_ids)}"
        with _temporarily_enable(spark, _SHUFFLE_CLEANUP_SETTING):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield write_temp_table
    finally:
        temp_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame across actions and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for jobs with no output location."""
    return RunOwnedFolder(SharedPath(spark, _get_checkpoint_dir(spark)), prefix).uri


@contextmanager
def _temporarily_enable(spark: SparkSession, setting: str) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, True)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or _get_process_temp_dir())
    return sc.getCheckpointDir()


def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="fieldtally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
