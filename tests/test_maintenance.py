"""Tests for key-constrained inserts, warehouse rebuilds and repairs. All responses are synthetic."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from obsmart.model import (
    CITIES,
    DAILY,
    DIM_CITY,
    DIM_CONDITION,
    FACT,
    HISTORY,
    KEYED_READINGS,
    QUARANTINE,
    REJECTED_ROWS_LOG,
    REPAIRS_LOG,
    RESPONSES,
)
from obsmart.plans.ingest import load_responses
from obsmart.plans.inserts import insert_rows, insert_responses
from obsmart.plans.publish import publish_marts
from obsmart.plans.rebuild import rebuild
from obsmart.plans.repair import repair_warehouse
from obsmart.queries import maintenance
from obsmart.sources import files
from obsmart.sources.warehouse import Warehouse
from tests.support import (
    make_response_row,
    assert_matches_sql,
    to_multiset,
    epoch,
    export,
    make_df,
    make_payload,
    make_responses_df,
    values,
)

KEY = HISTORY.primary_key
CONDITION = DIM_CONDITION.primary_key
EAST, WEST = 25200, 14400


def test_insert_reports_first_matching_outcome_per_row(spark, warehouse):
    def insert_readings(*rows):
        records = [
            dict(zip((KEY, "city_id", "datetime_unix", CONDITION), row)) for row in rows
        ]
        return dict(
            insert_rows(
                warehouse,
                KEYED_READINGS,
                make_df(spark, KEYED_READINGS, records),
                [KEY],
            ).collect()
        )

    warehouse.replace(DIM_CITY, make_df(spark, DIM_CITY, [{"city_id": 1}]))
    warehouse.replace(DIM_CONDITION, make_df(spark, DIM_CONDITION, [{CONDITION: 5}]))
    assert insert_readings((1, 1, 100, 5)) == {1: "written"}
    cases = {
        (2, 1, 100, 9): "duplicate_key",
        (3, 1, 200, 9): "unknown_condition",
        (4, 1, 200, None): "written",
        (5, 1, 200, 9): "duplicate_key",
        (6, 2, 200, 9): "unknown_city",
        (7, 2, 200, 5): "unknown_city",
        (8, None, 200, 5): "null_key",
        (9, None, 200, 5): "null_key",
    }
    assert insert_readings(*cases) == {
        row[0]: outcome for row, outcome in cases.items()
    }
    assert values(warehouse.read(KEYED_READINGS), KEY) == [1, 4]
    assert values(warehouse.read(REJECTED_ROWS_LOG), "row_id") == [2, 3, 5, 6, 7, 8, 9]


def test_insert_responses_is_idempotent(spark, warehouse):
    warehouse.replace(
        DIM_CITY, make_df(spark, DIM_CITY, [{"city_id": 1, "city_name": "Stored"}])
    )
    cities_df = make_df(
        spark,
        CITIES,
        [{"city_id": city_id, "city_name": "Offered"} for city_id in (1, 2)],
    )
    responses_df = make_responses_df(
        spark,
        [make_payload(id=2), make_payload(id=2, timezone=0), make_payload(id=3), "{}"],
    )
    assert (
        to_multiset(insert_responses(warehouse, cities_df, responses_df), "outcome")[
            ("written",)
        ]
        == 3
    )
    assert (
        to_multiset(insert_responses(warehouse, cities_df, responses_df), "outcome")[
            ("written",)
        ]
        == 0
    )
    assert values(warehouse.read(DIM_CITY), "city_name") == ["Offered", "Stored"]
    assert (
        max(
            to_multiset(
                warehouse.read(REJECTED_ROWS_LOG), *REJECTED_ROWS_LOG.natural_key
            ).values()
        )
        == 1
    )


def test_rebuild_matches_incremental_load_and_publish(spark, tmp_path, warehouse):
    def make_response(response_id, city_id, offset, observed_time, polled_time):
        dt = epoch(f"2026-03-29 {observed_time}")
        payload = make_payload(
            {"main.temp": response_id},
            id=city_id,
            name=str(response_id),
            timezone=offset,
            dt=dt,
        )
        return make_response_row(response_id, payload, f"2026-03-29 {polled_time}")

    early_batch = [
        make_response(1, 1, EAST, "10:00", "10:30"),
        make_response(2, 1, EAST, "17:10", "17:14"),
        make_response_row(3, "", "2026-03-29"),
    ]
    middle_batch = [
        make_response(4, 1, WEST, "11:00", "17:15"),
        make_response(5, 2, WEST, "19:00", "19:30"),
    ]
    middle_batch += [
        make_response(6, 2, WEST, "19:00", "20:30"),
        make_response(7, 3, EAST, "09:00", "17:15"),
    ]
    late_batch = [make_response(8, 2, 0, "18:00", "22:15")]

    incremental_warehouse = Warehouse(spark, str(tmp_path / "live"))
    for rows, publish_hour in [
        (early_batch, 17),
        (middle_batch, 22),
        (late_batch, None),
    ]:
        load_responses(
            incremental_warehouse,
            make_df(spark, RESPONSES, rows),
            on_error="quarantine",
        )
        if publish_hour:
            publish_marts(
                incremental_warehouse, datetime(2026, 3, 29, publish_hour, 15)
            )
    archive_df = make_df(
        spark, RESPONSES, [*early_batch, *middle_batch, *late_batch] * 2
    )
    facts_df, _ = rebuild(warehouse, archive_df)

    publish_hours = to_multiset(
        facts_df.selectExpr("int(temperature)", "hour(published_at)")
    )
    assert publish_hours == Counter([(1, 17), (2, 22), (4, 22), (5, 22)])
    for table in (QUARANTINE, CITIES, HISTORY, DIM_CITY, DIM_CONDITION, FACT, DAILY):
        assert to_multiset(warehouse.read(table), *table.attributes) == to_multiset(
            incremental_warehouse.read(table), *table.attributes
        ), table.name
    assert not to_multiset(warehouse.read(FACT), KEY, "temperature") - to_multiset(
        warehouse.read(HISTORY), KEY, "temperature"
    )
    with pytest.raises(ValueError, match="empty"):
        rebuild(warehouse, archive_df)


def test_rebuild_matches_reference_sql_with_random_offset_changes(spark, tmp_path):
    rng = random.Random(5)

    def make_random_response(response_id):
        observed_at = datetime(2026, 3, 28) + timedelta(hours=rng.randrange(90))
        polled_at = observed_at + timedelta(
            minutes=15 * rng.choice([-200, 0, 1, 1, 2, 9, 21])
        )
        offset = rng.choice([7199, 7200, 25199, 25200, 46799, 46800])
        payload = make_payload(
            {"main.temp": rng.randrange(9)},
            id=rng.randrange(9),
            timezone=offset,
            dt=epoch(str(observed_at)),
        )
        return make_response_row(response_id, payload, polled_at)

    data_dir = export(
        tmp_path,
        RESPONSES,
        [make_random_response(response_id) for response_id in range(700)],
    )
    assert_matches_sql(
        maintenance.rebuild_warehouse(spark, data_dir),
        maintenance.REBUILT_FACTS_SQL,
        data_dir,
    )


@pytest.mark.parametrize("stops_at", [None, DAILY, HISTORY])
def test_repair_resumes_after_failure_and_is_idempotent(
    spark, warehouse, monkeypatch, stops_at
):
    # (key, epoch, temperature). The first two rows are duplicates; rows with a null epoch do not count as duplicates.
    readings = [(1, 100, 99), (2, 100, 10), (3, 200, 20), (4, None, 30), (5, None, 40)]
    rows = [
        {KEY: key, "city_id": 1, "temperature": temperature}
        for key, _, temperature in readings
    ]
    summary = {"city_id": 1, "temperature_daily": 7}
    daily_rows = [
        {**summary, DAILY.primary_key: day, "date_local": date(2025, 6, day)}
        for day in (1, 2)
    ]
    history_rows = [
        {**row, "datetime_unix": dt} for row, (_, dt, _) in zip(rows, readings)
    ]
    warehouse.append(HISTORY, make_df(spark, HISTORY, history_rows))
    warehouse.append(
        FACT,
        make_df(
            spark,
            FACT,
            [{**row, "datetime_local": datetime(2025, 6, 1)} for row in rows],
        ),
    )
    warehouse.append(DAILY, make_df(spark, DAILY, daily_rows))
    arrivals_df = make_df(
        spark,
        RESPONSES,
        [
            make_response_row(1, "", "2025-06-01 02:30"),
            make_response_row(2, "", "2025-06-01 01:30"),
        ],
    )
    arrivals_df = arrivals_df.withColumnRenamed("response_id", KEY)

    def create_file_or_fail(spark, path, original_create_file=files.create_file):
        if f"/{stops_at.name}/" in path:
            raise RuntimeError("stopped")
        original_create_file(spark, path)

    if stops_at:
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(files, "create_file", create_file_or_fail)
            repair_warehouse(warehouse, arrivals_df)
    repair_warehouse(warehouse, arrivals_df)

    assert (
        values(warehouse.read(HISTORY), KEY)
        == values(warehouse.read(FACT), KEY)
        == [2, 3, 4, 5]
    )
    assert to_multiset(
        warehouse.read(DAILY), DAILY.primary_key, "temperature_daily"
    ) == Counter([(1, 25), (2, 7)])
    assert repair_warehouse(warehouse, arrivals_df).collect() == []
    assert to_multiset(warehouse.read(REPAIRS_LOG), "target", "row_id") == Counter(
        [("history", 1), ("reading", 1), ("day", 1)]
    )
