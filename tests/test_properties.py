"""Property-based tests for invariants of the core load."""

from collections import Counter
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from obsmart.model import CITIES, HISTORY, STAGING
from obsmart.operators import core
from tests.support import POLLED_AT, to_multiset, make_df

# Keep cardinality low so that city, reading and poll keys collide often.
STAGED_ROWS = st.lists(
    st.fixed_dictionaries(
        {
            "city_id": st.sampled_from([None, -1, 1, 2**63 - 1]),
            "dt": st.sampled_from([None, 0, 1, 2**32 - 1]),
            "main_temp": st.sampled_from([None, -5, 5]),
            "city_name": st.sampled_from([None, "", "a", "A"]),
            "polled_at": st.integers(0, 3).map(
                lambda hours: POLLED_AT + timedelta(hours=hours)
            ),
        }
    ),
    min_size=10,
    max_size=40,
)
FEW_EXAMPLES = settings(max_examples=5, deadline=None, database=None)


@FEW_EXAMPLES
@given(STAGED_ROWS, st.integers(0, 40))
def test_batched_load_matches_row_by_row_load_for_any_split(spark, rows, split_index):
    sorted_rows = sorted(
        ({**row, "response_id": n} for n, row in enumerate(rows)),
        key=lambda row: row["polled_at"],
    )
    expected_names, expected_temperatures = {}, {}
    for row in sorted_rows:
        if row["city_id"] is not None:
            expected_names[row["city_id"]] = row["city_name"]
            if row["dt"] is not None:
                expected_temperatures.setdefault(
                    (row["city_id"], row["dt"]), row["main_temp"]
                )

    cities_df = make_df(spark, CITIES, [])
    history_df = make_df(spark, HISTORY, [])
    # The second batch replays the rows of the first, simulating a retry after a crash.
    for key_block, batch in enumerate([sorted_rows[:split_index], sorted_rows]):
        staged_df = make_df(spark, STAGING, batch[::-1])
        cities_df = core.upsert_cities(cities_df, staged_df).drop("action")
        history_df = history_df.unionByName(
            core.load_observations(staged_df, history_df, key_block)
        )

    history_rows = history_df.select(
        "weather_id", "city_id", "datetime_unix", "temperature"
    ).collect()
    assert Counter(row[1:] for row in history_rows) == Counter(
        (*key, value) for key, value in expected_temperatures.items()
    )
    assert len({row.weather_id for row in history_rows}) == len(history_rows)
    assert to_multiset(cities_df, "city_id", "city_name") == Counter(
        expected_names.items()
    )


@FEW_EXAMPLES
@given(STAGED_ROWS)
def test_load_without_poll_times_is_independent_of_row_order_and_partitioning(
    spark, rows
):
    def run_load(ordered_rows, num_partitions):
        staged_df = make_df(
            spark, STAGING, [{**row, "polled_at": None} for row in ordered_rows]
        ).repartition(num_partitions)
        cities_df = core.upsert_cities(make_df(spark, CITIES, []), staged_df)
        return to_multiset(cities_df), to_multiset(
            core.load_observations(staged_df, make_df(spark, HISTORY, []), 0)
        )

    assert run_load(rows, 1) == run_load(rows[::-1], 5)
