"""Tests that jobs which write, iterate or stream handle empty input tables."""

import pytest

from obsmart.model import LOCATIONS, RESPONSES, WAREHOUSE_TABLES
from obsmart.queries import (
    core,
    geography,
    maintenance,
    marts,
    monitoring,
    reports,
    staging,
)
from tests.support import export


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in (LOCATIONS, RESPONSES, *WAREHOUSE_TABLES):
        export(data_dir, table, [])
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        core.loaded_core,
        geography.city_regions,
        geography.nearest_cities,
        maintenance.enforce_keys,
        maintenance.rebuild_warehouse,
        marts.caught_up_marts,
        marts.published_marts,
        marts.upsert_dim_city,
        monitoring.approx_busiest_locations,
        monitoring.approx_distinct_readings,
        monitoring.location_resolution,
        monitoring.payload_field_census,
        reports.condition_report,
        reports.forecast_temperature,
        reports.hourly_series,
        staging.quarantine_responses,
        staging.read_landed_files,
        staging.stage_answers,
        staging.stage_polls_strict,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, setting, empty_tables, query):
    setting("spark.sql.shuffle.partitions", "2")
    assert query(spark, empty_tables).collect() == []
