"""Helpers for running Arrow and NumPy functions inside Spark tasks with bounded memory.

A batch function is a generator that yields each output batch as a list of columns in schema order.
"""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obsmart.llm.arrays import lengths_to_offsets, run_offsets
from obsmart.sources.files import create_file, qualify_path
from obsmart.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]
BatchResults = Iterator[Sequence]

# Transferring a batch to Python holds several copies of it in memory, all outside the executor heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 12 << 20
# The intermediate arrays that a batch function builds are tens of times larger than the input text.
SLICE_BYTES = 2 << 20
# Fixed per-row memory overhead, regardless of text length.
_ROW_BYTES = 1024

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and default the session's Arrow batch size limit to `BATCH_BYTES`.

    Spark reads the limit only when an action runs, so it has to stay set. It does not affect results.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was loaded from an archive they already have."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    create_file(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(qualify_path(spark, zip_path))
    _contexts_with_package.add(sc)


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage.

    Arrow uses a different allocator from NumPy and the tokenizers, so neither can reuse memory the other has freed.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], BatchResults], schema: str
) -> DataFrame:
    """Apply `func` to the non-empty Arrow batches of each partition."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group by the integer column `key` and apply `func`, which returns rows, to each group.

    The caller must bound the group size. Unlike `applyInArrow`, this sends many small groups to Python
    in a single batch.
    """

    def process_groups(batches: Batches) -> BatchResults:
        buffered_rows: list[tuple] = []
        for group in _align_batches_to_groups(batches, key):
            buffered_rows += func(group)
            if len(buffered_rows) >= 1000:
                yield zip(*buffered_rows)
                buffered_rows = []
        if buffered_rows:
            yield zip(*buffered_rows)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_groups, schema
    )


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    group_slices: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_offsets(keys)):
            if group_slices and keys[start] != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            current_key = keys[start]
            group_slices.append(batch.slice(start, end - start))
    if group_slices:
        yield pa.concat_batches(group_slices)


def split_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total cost exceeds `budget` by at most one row."""
    return (
        slice(start, end)
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(costs)[:-1] // budget)
        )
    )


def split_by_text_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split an array of texts into slices of about `target_bytes`. Individual texts are never split."""
    return split_by_cost(pc.binary_length(texts).to_numpy() + _ROW_BYTES, target_bytes)


def rebatch_by_text_bytes(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches so that each holds about `target_bytes` of `text`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in split_by_text_bytes(batch["text"], target_bytes)
    )
