"""End-to-end tests of the warehouse CLI commands."""

import pytest

from obsmart import cli
from obsmart.model import HISTORY
from tests.support import make_df, values


def test_audit_fails_on_orphaned_foreign_key(spark, warehouse):
    warehouse.append(
        HISTORY,
        make_df(spark, HISTORY, [{"weather_id": 1, "city_id": 5, "datetime_unix": 0}]),
    )
    with pytest.raises(SystemExit, match="keys are broken"):
        cli.main(["audit", "--warehouse", warehouse.root], spark)


def test_missing_access_key_error_names_environment_variable(spark, monkeypatch):
    monkeypatch.delenv(cli.ACCESS_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.ACCESS_KEY_VARIABLE):
        cli.main(
            [
                "poll",
                "--feed",
                "feed",
                "--url",
                "https://service.invalid",
                "--locations",
                "names.txt",
            ],
            spark,
        )
