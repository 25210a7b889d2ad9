"""Test warehouse table storage and recovery from partial writes."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from obsmart.model import CITIES, DAILY, DIM_CITY, FACT, HISTORY, WAREHOUSE_TABLES
from obsmart.operators.integrity import IntegrityError
from obsmart.operators.keys import BLOCK_SIZE
from obsmart.plans.transfer import import_tables
from obsmart.sources.scratch import materialize, get_scratch_root
from obsmart.sources.warehouse import Warehouse
from tests.support import make_arrow_table, to_multiset, epoch, export, make_df, values


def make_cities_df(spark, *city_ids):
    return make_df(spark, CITIES, [{"city_id": city_id} for city_id in city_ids])


def test_new_warehouse_has_empty_tables_with_expected_schemas(warehouse):
    warehouse.initialize()
    for table in WAREHOUSE_TABLES:
        df = warehouse.read(table)
        assert df.schema == table.schema
        assert df.isEmpty()


def test_reinitialize_preserves_rows_unless_reset(spark, warehouse):
    warehouse.replace(CITIES, make_cities_df(spark, 1))
    warehouse.append(FACT, make_df(spark, FACT, [{"weather_id": 1}]))
    warehouse.initialize()
    assert (warehouse.read(CITIES).count(), warehouse.read(FACT).count()) == (1, 1)
    warehouse.initialize(reset=True)
    assert (warehouse.read(CITIES).count(), warehouse.read(FACT).count()) == (0, 0)


def test_replace_from_same_table_keeps_previous_version_readable(spark, warehouse):
    warehouse.replace(CITIES, make_cities_df(spark, 1, 2))
    previous_df = warehouse.read(CITIES)
    previous_dir = warehouse.location(CITIES)
    warehouse.replace(CITIES, previous_df.withColumn("city_id", col("city_id") + 10))
    assert values(warehouse.read(CITIES), "city_id") == [11, 12]
    assert values(previous_df, "city_id") == [1, 2]
    assert warehouse.superseded(CITIES) == [previous_dir]


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace(CITIES, make_cities_df(spark, 1, 2))
    failing_df = warehouse.read(CITIES).withColumn(
        "city_name", expr("if(city_id = 2, raise_error('stop'), 'new')")
    )
    with pytest.raises(Exception, match="stop"):
        warehouse.replace(CITIES, failing_df)
    assert to_multiset(warehouse.read(CITIES), "city_id", "city_name") == Counter(
        [(1, None), (2, None)]
    )


def test_replace_all_leaves_tables_unchanged_if_one_write_fails(spark, warehouse):
    failing_df = make_cities_df(spark, 1).withColumn("utc_offset", lit("east"))
    with pytest.raises(Exception, match="does not fit"):
        warehouse.replace_all({CITIES: make_cities_df(spark, 1), DIM_CITY: failing_df})
    assert warehouse.read(CITIES).isEmpty()


def test_partially_written_version_is_ignored(spark, warehouse):
    warehouse.replace(CITIES, make_cities_df(spark, 1))
    export(Path(warehouse.root, CITIES.name, "v000002"), CITIES, [{"city_id": 99}])
    assert values(warehouse.read(CITIES), "city_id") == [1]
    warehouse.replace(CITIES, make_cities_df(spark, 2))
    assert values(warehouse.read(CITIES), "city_id") == [2]


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, warehouse):
    warehouse.initialize()
    orphaned_dir = Path(
        warehouse.location(FACT),
        "_temporary/0/task_202506010000_0001_m_000000/day=2025-06-01",
    )
    orphaned_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(FACT, [{"weather_id": 1}]), orphaned_dir / "part-00000.parquet"
    )
    warehouse.append(
        FACT,
        make_df(
            spark, FACT, [{"weather_id": 1, "datetime_local": datetime(2025, 6, 1)}]
        ),
    )
    assert values(warehouse.read(FACT), "weather_id") == [1]


@pytest.mark.parametrize("seeded", [False, True])
@pytest.mark.parametrize(
    "table, as_stored",
    [
        (HISTORY, epoch),
        (FACT, datetime.fromisoformat),
        (DAILY, lambda text: date.fromisoformat(text[:10])),
    ],
)
def test_date_filtered_read_returns_matching_and_null_date_rows(
    spark, tmp_path, table, as_stored, seeded
):
    timestamps = [
        "2025-06-01 23:59:59",
        "2025-06-02 00:00:00",
        "2025-06-02 23:59:59",
        "2025-06-03 00:00:00",
    ]
    rows = [
        {table.primary_key: n, table.dated_by: as_stored(ts)}
        for n, ts in enumerate(timestamps)
    ]
    rows.append({table.primary_key: 9})
    warehouse = Warehouse(
        spark,
        tmp_path / "warehouse",
        export(tmp_path / "seed", table, rows) if seeded else None,
    )
    if not seeded:
        warehouse.append(table, make_df(spark, table, rows))

    assert values(warehouse.read(table, [date(2025, 6, 2)]), table.primary_key) == [
        1,
        2,
        9,
    ]
    assert values(warehouse.read_since(table, date(2025, 6, 2)), table.primary_key) == [
        1,
        2,
        3,
        9,
    ]
    assert values(warehouse.read(table, []), table.primary_key) == [9]


def test_multi_day_append_writes_one_file_per_date_partition(spark, warehouse):
    rows = [
        {"weather_id": n, "datetime_local": datetime(2025, 6, 1 + n % 10)}
        for n in range(200)
    ]
    warehouse.append(FACT, make_df(spark, FACT, rows).repartition(8), many_days=True)
    stored_df = warehouse.read(FACT)
    assert (stored_df.count(), len(stored_df.inputFiles())) == (200, 10)


def test_writes_extend_seed_data_without_modifying_seed_files(spark, tmp_path):
    seed_dir = tmp_path / "seed"
    export(seed_dir, CITIES, [{"city_id": 1}])
    export(seed_dir, FACT, [{"weather_id": 1}])
    original_contents = {path: path.read_bytes() for path in seed_dir.iterdir()}

    warehouse = Warehouse(spark, tmp_path / "warehouse", str(seed_dir))
    warehouse.initialize()
    warehouse.append(FACT, make_df(spark, FACT, [{"weather_id": 2}]))
    warehouse.replace(CITIES, warehouse.read(CITIES).union(make_cities_df(spark, 5)))

    assert values(warehouse.read(FACT), "weather_id") == [1, 2]
    assert values(warehouse.read(CITIES), "city_id") == [1, 5]
    assert {path: path.read_bytes() for path in seed_dir.iterdir()} == original_contents


def test_missing_seed_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, tmp_path / "warehouse", str(tmp_path / "missing"))


def test_key_blocks_are_unique_and_resume_after_imported_keys(spark, warehouse):
    assert [warehouse.reserve_key_block(HISTORY) for _ in range(11)] == list(range(11))
    warehouse.replace(
        HISTORY, make_df(spark, HISTORY, [{"weather_id": 50 * BLOCK_SIZE}])
    )
    assert warehouse.reserve_key_block(HISTORY) == 51


def test_import_with_duplicate_primary_key_leaves_warehouse_unchanged(spark, warehouse):
    sources = {
        FACT: make_df(spark, FACT, [{"weather_id": 1}]),
        CITIES: make_cities_df(spark, 1, 1),
    }
    with pytest.raises(IntegrityError, match="dds_cities"):
        import_tables(warehouse, sources.get, sources)
    assert warehouse.read(FACT).isEmpty()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert values(materialized_df, "id") == [0, 1, 2]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
