"""Shared helpers for deduplicating, validating and converting embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall

from obsmart.llm.arrays import list_offsets


def deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one `embedding` per non-null `vec_id`, keeping the smallest vector when duplicates differ."""
    rows = embeddings.filter("vec_id is not null").select(
        col("vec_id").cast("bigint"), "embedding"
    )
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def is_finite(vector: str) -> Column:
    """Check that all components are finite. Yields false or null for a null vector or a null, infinite or NaN component."""
    return forall(vector, lambda component: F.abs(component) < float("inf"))


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < np.diff(list_offsets(vectors))[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
