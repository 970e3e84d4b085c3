"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources.folders import save_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fleetgauge-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, prefixed with ``purpose``."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate the lineage. The checkpoint survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as Parquet. Prefer this to ``checkpoint_reliably`` for large, repeatedly scanned data."""
    return save_parquet(rows, make_unique_path(rows.sparkSession, purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed.

    Each partition is one block, and deserialized blocks are many times larger than the source Parquet.
    Blocks are therefore stored serialized, which PySpark compresses unless ``spark.rdd.compress`` is off.
    """
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. A failure is raised only after all actions have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
