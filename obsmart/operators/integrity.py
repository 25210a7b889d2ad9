"""Key constraint checks implemented as queries, since Parquet tables cannot enforce constraints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when, zeroifnull

from obsmart.model import Table
from obsmart.operators.relational import filter_to_batch_range


class IntegrityError(Exception):
    """Raised before any write when a load would violate a key constraint."""


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that are duplicated or contain a null, each with its `row_count`."""
    return _count_rows_per_key(df, keys).filter((col("row_count") > 1) | has_null(keys))


def find_foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the `key` values missing from the parent, each with its `row_count`. Nulls are allowed."""
    return _count_rows_per_key(child_df.filter(isnotnull(key)), [key]).join(
        parent_df.select(key), key, "left_anti"
    )


def require_no_violations(violations_df: DataFrame, rule: str) -> None:
    """Raise `IntegrityError` with an example row if `violations_df` is not empty."""
    example = violations_df.first()
    if example is not None:
        raise IntegrityError(f"{rule}: {example.asDict()}")


def enforce_key_constraints(
    new_df: DataFrame,
    table: Table,
    read_table: Callable[[Table], DataFrame],
    stored: DataFrame | None = None,
) -> None:
    """Raise `IntegrityError` if `new_df` violates a foreign key, or the primary key given any `stored` rows."""
    key = table.primary_key
    keys_df = new_df.select(key)
    if stored is not None:
        keys_df = keys_df.union(
            filter_to_batch_range(stored, keys_df, key)
            .select(key)
            .join(keys_df, key, "left_semi")
        )
    violations = {f"a {key} of its own": find_primary_key_violations(keys_df, [key])}
    for parent in table.parents:
        violations[f"a parent in {parent.name}"] = find_foreign_key_violations(
            new_df, read_table(parent), parent.primary_key
        )
    labelled_dfs = [
        df.toDF("key", "row_count").withColumn("needs", lit(rule))
        for rule, df in violations.items()
    ]
    require_no_violations(
        reduce(DataFrame.unionByName, labelled_dfs),
        f"each row must keep the keys of {table.name}",
    )


def audit_keys(
    read_table: Callable[[Table], DataFrame], tables: Iterable[Table]
) -> DataFrame:
    """Return null and duplicate counts, with one row per primary key and natural key."""

    def audit_key(table: Table, key_kind: str, keys: Sequence[str]) -> DataFrame:
        null_rows = when(has_null(keys), col("row_count"))
        duplicate_rows = when(~has_null(keys), col("row_count") - 1)
        return find_primary_key_violations(read_table(table), keys).select(
            lit(table.name).alias("table_name"),
            lit(key_kind).alias("key_kind"),
            lit(",".join(keys)).alias("key_columns"),
            zeroifnull(F.sum(null_rows)).alias("null_key_rows"),
            count(duplicate_rows).alias("repeated_keys"),
            zeroifnull(F.sum(duplicate_rows)).alias("surplus_rows"),
        )

    audit_dfs = []
    for table in tables:
        if table.primary_key:
            audit_dfs.append(audit_key(table, "primary", [table.primary_key]))
        if table.natural_key:
            audit_dfs.append(audit_key(table, "natural", table.natural_key))
    return reduce(DataFrame.unionByName, audit_dfs)


def audit_foreign_keys(
    read_table: Callable[[Table], DataFrame], tables: Iterable[Table]
) -> DataFrame:
    """Return one row per foreign key value that is missing from its parent table."""

    def audit_foreign_key(child: Table, parent: Table) -> DataFrame:
        return find_foreign_key_violations(
            read_table(child), read_table(parent), parent.primary_key
        ).select(
            lit(child.name).alias("table_name"),
            lit(parent.name).alias("parent_name"),
            col(parent.primary_key).alias("missing_key"),
            "row_count",
        )

    return reduce(
        DataFrame.unionByName,
        [
            audit_foreign_key(child, parent)
            for child in tables
            for parent in child.parents
        ],
    )


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def has_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, map(isnull, keys))
