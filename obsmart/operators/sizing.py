"""Size-based tuning helpers. They use Spark's plan statistics and do not trigger a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from obsmart.session import overridden

# Spark sizes tasks by compressed bytes. This size holds a few hundred thousand responses or readings.
TASK_BYTES = 16 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for `rows`, which for stored tables is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether `rows` are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether `rows` is known to fill a task on every core, which justifies an extra pre-filtering job."""
    return (
        _estimate_stored_bytes(rows)
        > rows.sparkSession.sparkContext.defaultParallelism * TASK_BYTES
    )


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and the estimated scan partition count of `rows`."""
    spark = rows.sparkSession
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        configured_partitions,
        _estimate_stored_bytes(rows) // spark._jconf.filesMaxPartitionBytes(),
    )


def _estimate_stored_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    # Skip sources of unknown size, for which Spark reports the maximum possible size.
    return sum(
        size for size in sizes if size < rows.sparkSession._jconf.defaultSizeInBytes()
    )


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Cap task size within the block, so that the task count scales with the stored size of `rows`.

    Each task reads at most about `TASK_BYTES` of file or shuffle data. Lower session limits are preserved.
    """
    spark = rows.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limit_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        name: min(parse_bytes(spark.conf.get(name)), TASK_BYTES) for name in limit_keys
    }
    # A scan with slightly more than one task per core would leave most cores idle during the last wave.
    num_cores = spark.sparkContext.defaultParallelism
    if _estimate_stored_bytes(rows) > num_cores * TASK_BYTES // 2:
        settings["spark.sql.files.minPartitionNum"] = 3 * num_cores
    with overridden(spark, settings), overridden(
        spark, {"spark.sql.shuffle.partitions": estimate_shuffle_partitions(rows)}
    ):
        yield
