"""Warehouse tables, stored as versioned Parquet directories under one root.

    <root>/dds_cities/v000007/part-*.parquet
    <root>/dds_weather/v000001/day=2026-03-29/part-*.parquet

Overwriting a Parquet directory deletes before it writes, so a crash in between would lose the table.
`replace` therefore writes a new version alongside the current one, and readers use the highest
version that is marked complete. This module never deletes data: `superseded` lists what a retention
policy may remove. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, time, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from obsmart.functions.localtime import (
    epoch_date,
    epoch_seconds,
    local_date,
    timestamp_ntz_literal,
)
from obsmart.model import BIGINT, DATE, WAREHOUSE_TABLES, Table
from obsmart.operators.coercion import coerce_types
from obsmart.operators.integrity import enforce_key_constraints
from obsmart.operators.keys import get_next_key_block
from obsmart.sources import files
from obsmart.sources.exports import export_path, scan_table
from obsmart.sources.scratch import materialize, new_scratch_path

_COMPLETE_MARKER = "_COMPLETE"
_KEY_BLOCKS_DIR = "_key_blocks"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """Read and write the tables stored under `root`.

    If `seed` is set, the exported tables in that directory provide the initial contents. They are
    read in place and never modified, so a job can be dry-run on tables of any size without copying.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        if seed is not None and not files.exists(spark, str(seed)):
            raise FileNotFoundError(f"there is no seed folder {seed}")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.seed = seed

    @classmethod
    def scratch(cls, spark: SparkSession, seed: str | None = None) -> Warehouse:
        """Create a new warehouse in shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "warehouse"), seed)

    def initialize(self, reset: bool = False) -> None:
        """Create any missing tables. With `reset`, start a new, empty version of every table."""
        for table in WAREHOUSE_TABLES:
            if reset or not (self._versions(table) or self._is_seeded(table)):
                files.create_file(
                    self.spark, f"{self._next_folder(table)}/{_COMPLETE_MARKER}"
                )

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Return a snapshot of the table; later writes are not visible in the result.

        With `days`, the result contains at least the rows for those days and rows with a null date.
        Other partitions are pruned without listing their files.
        """
        if days is None:
            return self._read(table, lambda day: True, lit(True))
        partition_values = {day.isoformat() for day in days}
        range_filter = (
            _is_on_or_after(table, min(days))
            & ~_is_on_or_after(table, max(days) + timedelta(days=1))
            if days
            else lit(False)
        )
        return self._read(table, partition_values.__contains__, range_filter)

    def read_since(self, table: Table, start_date: date) -> DataFrame:
        """Like `read`, for all days on or after `start_date`."""
        return self._read(
            table,
            lambda day: day >= start_date.isoformat(),
            _is_on_or_after(table, start_date),
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Atomically replace the table's contents with `df`, which may be derived from the table itself."""
        self.replace_all({table: df})

    def replace_all(
        self, dfs_by_table: Mapping[Table, DataFrame], check_keys: bool = False
    ) -> None:
        """Write several tables in parallel, then commit the new versions in order once all writes succeed.

        With `check_keys`, a primary or foreign key violation raises `IntegrityError` before any commit.
        """
        version_dirs = {table: self._next_folder(table) for table in dfs_by_table}

        def write_table(table: Table) -> None:
            df = _prepare_for_write(table, dfs_by_table[table], many_days=True)
            df.write.parquet(
                version_dirs[table], partitionBy="day" if table.dated_by else None
            )

        with files.unsorted_writes(self.spark), ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_table), table)
                for table in dfs_by_table
            ]
        for future in futures:
            future.result()
        if check_keys:
            self._require_keys(version_dirs)
        for version_dir in version_dirs.values():
            files.create_file(self.spark, f"{version_dir}/{_COMPLETE_MARKER}")

    def append(
        self,
        table: Table,
        df: DataFrame,
        many_days: bool = False,
        check_keys: bool = False,
    ) -> None:
        """Append `df` to a date-partitioned table.

        Each task writes one file per day in its data. With `many_days`, rows are first rebalanced
        by day, which costs a shuffle but avoids writing many small files.

        With `check_keys`, a primary or foreign key violation raises `IntegrityError`, and no rows
        are appended.
        """
        if not table.dated_by:
            raise ValueError(f"{table.name} is only ever replaced")
        if check_keys:
            df = materialize(df, f"new-{table.name}")
            enforce_key_constraints(df, table, self.read, stored=self.read(table))
        with files.unsorted_writes(df.sparkSession):
            files.create_append_writer(
                _prepare_for_write(table, df, many_days)
            ).partitionBy("day").parquet(self.location(table))

    def reserve_key_block(self, table: Table) -> int:
        """Reserve a block of surrogate keys not used by any stored row or earlier load.

        Only the first reservation scans the table. A failed load leaves its block unused.
        """
        reservations_dir = f"{self.location(table)}/{_KEY_BLOCKS_DIR}"
        reserved_blocks = [
            int(name)
            for name in files.list_directory(self.spark, reservations_dir)
            if name.isdigit()
        ]
        block = (
            max(reserved_blocks) + 1
            if reserved_blocks
            else get_next_key_block(self.read(table), table.primary_key)
        )
        files.create_file(self.spark, f"{reservations_dir}/{block}")
        return block

    def location(self, table: Table) -> str:
        """Return the directory of the table's current version."""
        return self._folder(table, self._current_version(table))

    def superseded(self, table: Table) -> list[str]:
        """Return the directories of older versions, which new readers no longer need."""
        current_version = self._current_version(table)
        return [
            self._folder(table, version)
            for version in self._versions(table)
            if version < current_version
        ]

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for table in WAREHOUSE_TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def _require_keys(self, version_dirs: Mapping[Table, str]) -> None:
        def read_pending_or_current(table: Table) -> DataFrame:
            reader = self.spark.read.schema(table.schema)
            return (
                reader.parquet(version_dirs[table])
                if table in version_dirs
                else self.read(table)
            )

        for table in version_dirs:
            enforce_key_constraints(
                read_pending_or_current(table), table, read_pending_or_current
            )

    def _is_seeded(self, table: Table) -> bool:
        return self.seed is not None and files.exists(
            self.spark, export_path(self.seed, table)
        )

    def _folder(self, table: Table, version: int) -> str:
        return f"{self.root}/{table.name}/v{version:06d}"

    def _versions(self, table: Table) -> list[int]:
        names = files.list_directory(self.spark, f"{self.root}/{table.name}")
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d+", name))

    def _current_version(self, table: Table) -> int:
        """Return the latest committed version. Version 0 is the seed, if any, plus rows appended to it."""
        for version in reversed(self._versions(table)):
            if files.exists(
                self.spark, f"{self._folder(table, version)}/{_COMPLETE_MARKER}"
            ):
                return version
        return 0

    def _next_folder(self, table: Table) -> str:
        return self._folder(table, max(self._versions(table), default=0) + 1)

    def _read(
        self, table: Table, partition_filter: Callable[[str], bool], seed_filter: Column
    ) -> DataFrame:
        version = self._current_version(table)
        stored_df = self._read_folder(
            table, self._folder(table, version), partition_filter
        )
        if version > 0 or not self._is_seeded(table):
            return self._no_rows(table) if stored_df is None else stored_df
        seed_df = scan_table(self.spark, self.seed, table)
        if table.dated_by:
            seed_df = seed_df.filter(seed_filter | isnull(table.dated_by))
        return seed_df if stored_df is None else seed_df.unionByName(stored_df)

    def _read_folder(
        self, table: Table, version_dir: str, partition_filter: Callable[[str], bool]
    ) -> DataFrame | None:
        if not table.dated_by:
            return (
                self.spark.read.schema(table.schema).parquet(version_dir)
                if files.exists(self.spark, version_dir)
                else None
            )
        days = [
            name.removeprefix("day=")
            for name in files.list_directory(self.spark, version_dir)
            if name.startswith("day=")
        ]
        paths = [
            f"{version_dir}/day={day}"
            for day in days
            if day == _NULL_PARTITION or partition_filter(day)
        ]
        reader = self.spark.read.schema(table.schema.add("day", DATE)).option(
            "basePath", version_dir
        )
        return reader.parquet(*paths).drop("day") if paths else None

    def _no_rows(self, table: Table) -> DataFrame:
        """Return an empty DataFrame. Unlike with `createDataFrame([])`, the optimizer can eliminate joins with it."""
        null_exprs = [
            f"cast(null as {data_type.simpleString()}) as {name}"
            for name, data_type in table.types.items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)


def partition_date(table: Table) -> Column:
    """Return the expression for the `day` partition column of a date-partitioned table."""
    column = col(table.dated_by)
    return (
        epoch_date(column)
        if table.types[table.dated_by] == BIGINT
        else local_date(column)
    )


def _prepare_for_write(table: Table, df: DataFrame, many_days: bool) -> DataFrame:
    # Limits are validated when values enter staging, so they are not rechecked on every write.
    df = coerce_types(df, table, limits={})
    if not table.dated_by:
        return df
    with_day_df = df.withColumn("day", partition_date(table))
    # Unlike `repartition`, rebalancing splits a skewed day across multiple tasks.
    return with_day_df.hint("rebalance", "day") if many_days else with_day_df


def _is_on_or_after(table: Table, day: date) -> Column:
    """Build a filter for rows on or after `day`, as a plain comparison that allows Parquet predicate pushdown."""
    data_type = table.types[table.dated_by]
    midnight = timestamp_ntz_literal(datetime.combine(day, time()))
    return col(table.dated_by) >= (
        epoch_seconds(midnight) if data_type == BIGINT else midnight.cast(data_type)
    )
