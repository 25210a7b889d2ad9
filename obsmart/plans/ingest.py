"""Hourly jobs that load raw responses into staging, and staging into the core.

Each job is idempotent: it can be rerun after a failure at any point without changing completed work.
"""

from __future__ import annotations

import logging
from datetime import date
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from obsmart.functions.localtime import epoch_date, local_date, timestamp_ntz_literal
from obsmart.model import (
    ARRIVAL_ORDER,
    CITIES,
    CONDITIONS,
    HISTORY,
    QUARANTINE,
    RESPONSES,
    STAGING,
    STAGING_REJECTS,
)
from obsmart.operators import core
from obsmart.operators.coercion import coerce_types
from obsmart.operators.integrity import (
    find_primary_key_violations,
    require_no_violations,
)
from obsmart.operators.payloads import (
    filter_valid_polls,
    decode_payloads,
    flatten_observations,
    validate_polls,
    get_rejected_responses,
)
from obsmart.operators.relational import filter_new_rows
from obsmart.operators.sizing import bounded_tasks
from obsmart.sources.json_lines import read_json_lines
from obsmart.sources.scratch import cached, materialize
from obsmart.sources.warehouse import Warehouse

OnError = Literal["quarantine", "skip_poll", "fail"]

# Late readings can spread a single poll over several days. A batch spanning more days than this is a backlog.
_TYPICAL_DAY_COUNT = 8

_log = logging.getLogger(__name__)


class MalformedBatchError(Exception):
    """Raised when a batch is rejected because of a malformed response. Staging is left unchanged."""


def load_responses(
    warehouse: Warehouse,
    responses_df: DataFrame,
    on_error: OnError = "fail",
    strict: bool = False,
) -> None:
    """Run the full hourly load: stage a batch of raw responses, then load it into the core."""
    if ingest_batch(warehouse, responses_df, on_error):
        load_core(warehouse, strict)


def overwrite_staging(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Overwrite staging with flat rows, provided they all fit its schema. Arrival-order columns are optional."""
    missing_columns = {
        name: lit(None) for name in ARRIVAL_ORDER if name not in batch_df.columns
    }
    warehouse.replace(
        STAGING, coerce_types(batch_df.withColumns(missing_columns), STAGING)
    )


def ingest_batch(
    warehouse: Warehouse, responses_df: DataFrame, on_error: OnError = "fail"
) -> bool:
    """Overwrite staging with a batch of raw responses and return whether it was overwritten.

    With `fail`, any malformed response raises `MalformedBatchError`. Otherwise malformed responses go
    to the quarantine table; `quarantine` then stages all other responses, and `skip_poll` only the polls
    with no malformed response. If there is no such poll, staging is left unchanged.
    """
    if on_error not in get_args(OnError):
        raise ValueError(
            f"on_error must be one of {get_args(OnError)}, not {on_error!r}"
        )
    raw_df = responses_df.select(RESPONSES.columns)
    with bounded_tasks(raw_df), cached(
        _nullify_valid_payloads(decode_payloads(raw_df))
    ) as decoded_df:
        if on_error != "fail":
            _append_to_quarantine(
                warehouse, get_rejected_responses(decoded_df), decoded_df
            )
        elif (
            malformed_row := decoded_df.filter("not well_formed")
            .select("response_id", "q", "reason", "bad_columns")
            .first()
        ):
            raise MalformedBatchError(f"malformed answer: {malformed_row.asDict()}")
        accepted_df = (
            filter_valid_polls(decoded_df) if on_error == "skip_poll" else decoded_df
        )
        if on_error == "skip_poll" and accepted_df.isEmpty():
            return False
        warehouse.replace(STAGING, flatten_observations(accepted_df, is_cached=True))
        return True


def quarantine_malformed(warehouse: Warehouse, responses_df: DataFrame) -> None:
    """Append malformed responses to the quarantine table, skipping those already there. Nothing is staged."""
    _append_to_quarantine(
        warehouse, get_rejected_responses(decode_payloads(responses_df)), responses_df
    )


def stage_polls(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Apply polls to staging in time order, each atomically, and return the validation results.

    Each accepted poll overwrites the previous one, so all polls are validated in one pass and only the
    last accepted one is written. If none is accepted, staging is left unchanged.
    """
    validation_df = materialize(
        validate_polls(decode_payloads(responses_df)), "verdicts"
    )
    last_accepted = validation_df.agg(F.max("staged_poll")).first()[0]
    if last_accepted is not None:
        poll_df = responses_df.filter(
            col("polled_at") == timestamp_ntz_literal(last_accepted)
        )
        warehouse.replace(STAGING, flatten_observations(decode_payloads(poll_df)))
    return validation_df


def load_core(warehouse: Warehouse, strict: bool = False) -> None:
    """Upsert the staged cities and conditions into the core, then append the new readings.

    Rows missing a city or timestamp go to the rejects table. With `strict` they raise `IntegrityError`
    before anything is written, as do duplicate cities and conflicting condition descriptions within a
    poll. `strict` also validates the new readings' primary and foreign keys before they are appended.
    """
    staged_df = warehouse.read(STAGING)
    if strict:
        # A flat batch has no poll time and is treated as a single poll.
        with_poll_df = staged_df.withColumn("poll", struct("polled_at"))
        require_no_violations(
            find_primary_key_violations(with_poll_df, ["poll", "city_id"]),
            "each row of a poll must have a city of its own",
        )
        conditions_df = core.select_core_columns(
            with_poll_df, CONDITIONS.columns, "poll"
        ).distinct()
        violations_df = find_primary_key_violations(
            conditions_df, ["poll", CONDITIONS.primary_key]
        )
        require_no_violations(
            violations_df, "each condition of a poll must have an id and one wording"
        )
        require_no_violations(
            staged_df.filter("dt is null").select("city_id"),
            "each staged row must have a time",
        )

    warehouse.replace_all(
        {
            CITIES: core.upsert_cities(warehouse.read(CITIES), staged_df),
            CONDITIONS: core.upsert_conditions(warehouse.read(CONDITIONS), staged_df),
        }
    )

    # Only history partitions for the batch's days can hold its readings. Epochs span under 50,000 days, bounding the collect.
    day = when(core.has_natural_key(), epoch_date(col("dt")))
    rows_per_day = dict(staged_df.groupBy(day).count().collect())
    if missing_key_count := rows_per_day.pop(None, 0):
        _log.warning(
            "%d staged rows lack a city or a time and go to %s",
            missing_key_count,
            STAGING_REJECTS.name,
        )
        _append_rejects(warehouse, core.get_rows_missing_key(staged_df))
    history_df = warehouse.read(HISTORY, days=rows_per_day.keys())
    readings_df = core.load_observations(
        staged_df, history_df, warehouse.reserve_key_block(HISTORY)
    )
    with bounded_tasks(readings_df):
        warehouse.append(
            HISTORY,
            readings_df,
            many_days=len(rows_per_day) > _TYPICAL_DAY_COUNT,
            check_keys=strict,
        )


def audit_landed_lines(
    spark: SparkSession, landing_path: str, audit_path: str
) -> DataFrame:
    """Audit every line under `landing_path` and return one summary row per poll date and city.

    Corrupt lines are counted under a null city for their date. They are kept in full, with their source
    file and rejection reason, in the `well_formed=false` partition of the table written to `audit_path`.
    """
    decoded_df = decode_payloads(read_json_lines(spark, landing_path))
    is_well_formed = col("well_formed")
    lines_df = decoded_df.select(
        "poll_date",
        *[
            when(is_well_formed, col(name)).alias(name)
            for name in ("city_id", "dt", "rain_1h", "snow_1h")
        ],
        *[
            when(~is_well_formed, col(name)).alias(name)
            for name in ("file", "payload", "reason", "bad_columns")
        ],
        "well_formed",
    )
    lines_df.write.partitionBy("well_formed").parquet(audit_path)
    return (
        spark.read.schema(lines_df.schema)
        .parquet(audit_path)
        .groupBy("poll_date", "city_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("dt").alias("readings"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.sum(col("rain_1h").cast("decimal(18,4)")).alias("rain_sum"),
            F.sum(col("snow_1h").cast("decimal(18,4)")).alias("snow_sum"),
        )
    )


def _nullify_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.withColumn("payload", when(~col("well_formed"), col("payload")))


def _append_to_quarantine(
    warehouse: Warehouse, rejected_df: DataFrame, batch_df: DataFrame
) -> None:
    poll_dates = _collect_poll_dates(batch_df)
    new_df = filter_new_rows(
        rejected_df,
        warehouse.read(QUARANTINE, days=poll_dates),
        [QUARANTINE.primary_key],
    )
    warehouse.append(QUARANTINE, new_df, many_days=len(poll_dates) > 1)


def _append_rejects(warehouse: Warehouse, df: DataFrame) -> None:
    warehouse.append(
        STAGING_REJECTS,
        df.exceptAll(warehouse.read(STAGING_REJECTS, days=_collect_poll_dates(df))),
        many_days=True,
    )


def _collect_poll_dates(df: DataFrame) -> list[date]:
    return df.agg(collect_set(local_date(col("polled_at")))).first()[0]
