"""Import, export and summarize warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from obsmart.model import CORE_TABLES, MART_TABLES, Table
from obsmart.operators.integrity import (
    find_primary_key_violations,
    require_no_violations,
)
from obsmart.operators.relational import filter_to_batch_range, filter_new_rows
from obsmart.sources.jdbc import read_jdbc, write_jdbc
from obsmart.sources.scratch import materialize
from obsmart.sources.warehouse import Warehouse, partition_date


def import_tables(
    warehouse: Warehouse,
    read_table: Callable[[Table], DataFrame],
    tables: Iterable[Table] = (*CORE_TABLES, *MART_TABLES),
) -> None:
    """Overwrite each table with the DataFrame from `read_table`, such as an export or a database table.

    Loads rely on primary keys, so a null or duplicate key raises `IntegrityError` before any table changes.
    """
    sources = {table: read_table(table) for table in tables}
    key_violations = [
        find_primary_key_violations(df, [table.primary_key])
        .toDF("key", "row_count")
        .withColumn("table", lit(table.name))
        for table, df in sources.items()
        if table.primary_key
    ]
    if key_violations:
        require_no_violations(
            reduce(DataFrame.unionByName, key_violations),
            "primary keys must be filled and unique",
        )
    warehouse.replace_all(sources)


def export_marts_to_database(
    warehouse: Warehouse,
    url: str,
    date_range: Sequence[date] | None = None,
    overwrite: bool = False,
) -> None:
    """Export the marts over JDBC. The target tables must not exist unless `overwrite` is set.

    If `date_range` gives a first and last local date, update a previous export incrementally instead:
    overwrite the dimensions and append the facts in that range that are missing from the database.
    """
    for table in MART_TABLES:
        if date_range and table.dated_by:
            batch = warehouse.read_since(table, date_range[0]).filter(
                partition_date(table).between(*date_range)
            )
            existing = filter_to_batch_range(
                read_jdbc(warehouse.spark, url, table), batch, table.primary_key
            )
            write_jdbc(
                materialize(
                    filter_new_rows(batch, existing, [table.primary_key]), "delivery"
                ),
                url,
                table,
            )
        else:
            write_jdbc(
                warehouse.read(table),
                url,
                table,
                "overwrite" if date_range or overwrite else "error",
            )


def summarize_tables(
    read_table: Callable[[Table], DataFrame], tables: Iterable[Table]
) -> DataFrame:
    """Return one row per table with its `row_count` and, if date-partitioned, its `first_day` and `last_day`."""

    def summarize_table(table: Table) -> DataFrame:
        day = partition_date(table) if table.dated_by else lit(None).cast("date")
        return read_table(table).select(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, tables))
