"""Idempotent batch appends: each batch ID is committed once, even if its job is rerun or interrupted."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame

from obsmart.sources import files


def append_batch_once(df: DataFrame, table_path: str, batch_id: str) -> DataFrame:
    """Append `df` unless `batch_id` is already committed, and return the full table.

    Each attempt writes to its own directory, which is read only once it has a commit marker in `_complete`.
    """
    spark = df.sparkSession
    digest = hashlib.sha256(batch_id.encode()).hexdigest()
    committed_dirs = files.list_directory(spark, f"{table_path}/_complete")
    if not any(name.startswith(digest) for name in committed_dirs):
        committed_dirs.append(f"{digest}-{uuid.uuid4().hex}")
        df.write.parquet(f"{table_path}/{committed_dirs[-1]}")
        files.create_file(spark, f"{table_path}/_complete/{committed_dirs[-1]}")
    return spark.read.schema(df.schema).parquet(
        *(f"{table_path}/{name}" for name in committed_dirs)
    )
