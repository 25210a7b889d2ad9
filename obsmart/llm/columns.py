"""Column helpers for reading a documents table and preserving its input columns in operator output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the `text` column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_identity_key() -> Column:
    """Return a join key that matches only rows with the same id and text, even if ids are null or not unique."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("document")


def row_struct() -> Column:
    """Pack all input columns into one struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the columns packed by `row_struct` and add `result_cols`, replacing any with the same name."""
    input_cols = {
        name.lower(): col("row").getField(name).alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            input_cols
            | {name: value.alias(name) for name, value in result_cols.items()}
        ).values()
    )
