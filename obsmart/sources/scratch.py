"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from obsmart.session import overridden
from obsmart.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may do without one. It gets a temporary folder, which is
    removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="obsmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to scratch storage and read it back, truncating its lineage.

    Unlike `checkpoint()`, this runs the last stage only once, and later steps can prune columns.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    _write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, cache_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed result from `cache_dir`, or call `compute` and save its result there.

    Each attempt writes to its own subdirectory, so output from failed attempts is neither read nor deleted.
    """
    for name in files.list_directory(spark, cache_dir):
        if files.exists(spark, f"{cache_dir}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{cache_dir}/{name}")
    path = f"{cache_dir}/attempt-{uuid.uuid4().hex}"
    _write_parquet(compute(), path)
    return spark.read.parquet(path)


def _write_parquet(df: DataFrame, path: str) -> None:
    # The shuffle files of `df` are not needed after the write, so have Spark clean them up immediately.
    with overridden(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        df.write.parquet(path, compression="zstd")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
