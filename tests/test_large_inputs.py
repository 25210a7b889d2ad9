"""Tests of the large-input code paths, with size thresholds scaled down to a few rows. All responses are synthetic."""

import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from obsmart.model import CITIES, HISTORY, REPAIRS_LOG, RESPONSES, STAGING
from obsmart.operators import core, sizing
from obsmart.plans.ingest import ingest_batch
from obsmart.plans.repair import repair_warehouse
from obsmart.queries import maintenance
from obsmart.sources.exports import scan_table
from tests.support import (
    make_response_row,
    assert_matches_sql,
    to_multiset,
    epoch,
    export,
    make_df,
    make_payload,
    values,
)


@pytest.fixture
def writes(monkeypatch, capsys):
    """Record the path and query plan of each Parquet write, and whether Spark first sorts by the partition columns."""
    recorded_writes = []

    def spy_parquet(writer, path, original_parquet=DataFrameWriter.parquet, **options):
        writer._df.explain()
        sorts_by_partition = (
            writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        )
        recorded_writes.append((path, capsys.readouterr().out, sorts_by_partition))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return lambda name: [
        (plan, sorts_by_partition)
        for path, plan, sorts_by_partition in recorded_writes
        if f"/{name}" in path
    ]


def test_repair_logs_deletions_without_sorting_or_shuffling_null_columns(
    spark, warehouse, writes
):
    rows = [
        {HISTORY.primary_key: key, "city_id": 1, "datetime_unix": 100}
        for key in range(4)
    ]
    warehouse.append(HISTORY, make_df(spark, HISTORY, rows))
    repair_warehouse(warehouse)

    ((plan, sorts_by_partition),) = writes(REPAIRS_LOG.name)
    assert not sorts_by_partition and re.search(
        r"hashpartitioning\(target#\w+, row_id#\w+, action#\w+, city_id#\w+, \d+\)",
        plan,
    )
    assert values(warehouse.read(REPAIRS_LOG), "row_id") == [1, 2, 3]


def test_bounded_tasks_temporarily_increases_partitions_for_large_table(
    spark, tmp_path, monkeypatch
):
    responses_df = scan_table(
        spark,
        export(
            tmp_path, RESPONSES, [make_response_row(n, str(n)) for n in range(2000)]
        ),
        RESPONSES,
    )
    monkeypatch.setattr(
        sizing, "TASK_BYTES", sizing.estimated_bytes(responses_df) // 20
    )
    with sizing.bounded_tasks(responses_df):
        assert (
            responses_df.rdd.getNumPartitions()
            >= int(spark.conf.get("spark.sql.shuffle.partitions"))
            == 20
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_large_rebuild_assigns_observations_to_runs_without_shuffle(
    spark, tmp_path, monkeypatch, writes
):
    def make_observation(n):
        observed_at = datetime(2026, 3, 28) + timedelta(hours=n)
        utc_offset = (7200, 25200, 46799)[n % 7 % 3]
        payload = make_payload(
            {"main.temp": n}, id=n % 2, timezone=utc_offset, dt=epoch(str(observed_at))
        )
        return make_response_row(n, payload, observed_at + timedelta(minutes=15))

    data_dir = export(tmp_path, RESPONSES, [make_observation(n) for n in range(72)] * 2)
    monkeypatch.setattr(
        sizing, "TASK_BYTES", 4096 // spark.sparkContext.defaultParallelism
    )
    assert_matches_sql(
        maintenance.rebuild_warehouse(spark, data_dir),
        maintenance.REBUILT_FACTS_SQL,
        data_dir,
    )
    ((plan, _),) = writes("facts-")
    assert not re.search("hashpartitioning|Window", plan)


def test_large_batch_upsert_prefilters_to_latest_poll_per_city(
    spark, tmp_path, monkeypatch, writes
):
    early = datetime(2026, 3, 29, 1)
    late = datetime(2026, 3, 29, 2)
    updates = [
        (1, early, 9, "a"),
        (1, late, 1, "b"),
        (1, late, 2, "c"),
        (1, None, 8, "d"),
        (None, late, 3, "e"),
    ]
    updates += [
        (2, None, None, "f"),
        (2, None, None, "g"),
        (3, early, 4, "h"),
        (3, early, 4, "h"),
    ]
    rows = [
        dict(zip(("city_id", "polled_at", "response_id", "city_name"), update))
        for update in updates
    ]
    monkeypatch.setattr(sizing, "TASK_BYTES", 1)
    cities_df = core.upsert_cities(
        make_df(spark, CITIES, []),
        scan_table(spark, export(tmp_path, STAGING, rows), STAGING),
    )
    assert to_multiset(cities_df, "city_id", "city_name") == Counter(
        [(1, "c"), (2, "g"), (3, "h")]
    )
    assert len(writes("last-polls")) == 1


def test_large_batch_shuffles_only_potential_duplicates(
    spark, tmp_path, warehouse, monkeypatch, writes
):
    distinct_keys = [(n, n) for n in range(50)] + [(0, 50), (None, 51), (None, 52)]
    rows = [
        make_response_row(response_id, make_payload(id=city_id))
        for response_id, city_id in distinct_keys + distinct_keys[-5:]
    ]
    batch_df = scan_table(spark, export(tmp_path, RESPONSES, rows), RESPONSES)
    monkeypatch.setattr(
        sizing, "TASK_BYTES", 1024 // spark.sparkContext.defaultParallelism
    )
    ingest_batch(warehouse, batch_df, on_error="quarantine")

    assert to_multiset(warehouse.read(STAGING), "response_id", "city_id") == Counter(
        distinct_keys
    )
    ((plan, _),) = writes(STAGING.name)
    assert plan.index("LeftAnti") < plan.index("Exchange")
