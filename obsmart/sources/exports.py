"""Read a directory of exported tables, each stored as `<table name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart.model import Table


def export_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an exported table with its declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(table.schema).parquet(export_path(data_dir, table))
