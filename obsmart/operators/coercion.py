"""Enforce a table's declared column types, as a database does on insert."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, length, lit, raise_error, when

from obsmart.model import COLUMN_LIMITS, TEXT, Table


def coerce_types(
    df: DataFrame, table: Table, limits: Mapping[str, tuple[int, int]] = COLUMN_LIMITS
) -> DataFrame:
    """Select the table's columns by name and cast them to their declared types.

    Decimals are rounded half away from zero. An invalid cast, an overflow, or a string length or epoch
    value outside its `limits` fails the job with an error naming the column, whether or not the session
    is in ANSI mode.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    if missing := [name for name in table.columns if name not in source_types]:
        raise ValueError(f"rows for {table.name} lack the columns {', '.join(missing)}")

    def cast_or_raise(name: str) -> Column:
        value = col(name).try_cast(table.types[name])
        length_or_value = length(value) if table.types[name] == TEXT else value
        is_valid = (
            length_or_value.between(*limits[name])
            if name in limits
            else value.isNotNull()
        )
        error = raise_error(lit(f"a value does not fit {table.name}.{name}"))
        return when(isnull(name) | is_valid, value).otherwise(error)

    columns_to_check = [
        name
        for name, target_type in table.types.items()
        if source_types[name] != target_type or name in limits
    ]
    return df.selectExpr(*table.columns).withColumns(
        {name: cast_or_raise(name) for name in columns_to_check}
    )
