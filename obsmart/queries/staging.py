"""Queries that load API responses and flat batches into staging and report rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmart.model import QUARANTINE, RESPONSES, STAGING, STAGING_COLUMNS
from obsmart.plans import ingest
from obsmart.queries import fragments as sql
from obsmart.sources.exports import scan_table
from obsmart.sources.json_lines import write_json_lines
from obsmart.sources.scratch import new_scratch_path
from obsmart.sources.warehouse import Warehouse


def stage_flat_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the pending flat batch, write it to a new warehouse and return the staging table."""
    warehouse = Warehouse.scratch(spark)
    ingest.overwrite_staging(warehouse, scan_table(spark, data_dir, STAGING))
    return warehouse.read(STAGING).select(*STAGING_COLUMNS)


STAGE_FLAT_BATCH_SQL = f"select {sql.STAGING_SELECT_LIST} from stg_weather"


def stage_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses as one batch, quarantining malformed ones, and return the staging table."""
    warehouse = Warehouse.scratch(spark, seed=data_dir)
    ingest.ingest_batch(
        warehouse, scan_table(spark, data_dir, RESPONSES), on_error="quarantine"
    )
    return warehouse.read(STAGING)


STAGE_ANSWERS_SQL = f"""
    {sql.WITH_RESPONSES} select {sql.STAGING_SELECT_LIST}, polled_at, response_id from answers where well_formed
"""


def stage_polls_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each poll atomically, in order, and report whether it was accepted and the resulting staging state."""
    return ingest.stage_polls(
        Warehouse.scratch(spark), scan_table(spark, data_dir, RESPONSES)
    )


STAGE_POLLS_STRICT_SQL = f"""
    {sql.WITH_RESPONSES},
    polls as (
        select polled_at, count(*) as responses, count(*) filter (not well_formed) as malformed,
               min(response_id) filter (not well_formed) as first_malformed_id, bool_and(well_formed) as accepted
        from answers group by polled_at
    )
    select polls.*, staged.polled_at as staged_poll, coalesce(staged.responses, 0) as staged_rows
    from polls asof left join (select * from polls where accepted) as staged on polls.polled_at >= staged.polled_at
"""


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed responses and return each with its rejection reason and invalid columns.

    Raw payloads are kept in the quarantine table but omitted from the result.
    """
    warehouse = Warehouse.scratch(spark)
    ingest.quarantine_malformed(warehouse, scan_table(spark, data_dir, RESPONSES))
    return warehouse.read(QUARANTINE).drop("payload")


QUARANTINE_RESPONSES_SQL = f"""
    {sql.WITH_RESPONSES}
    select response_id, polled_at, q, http_status,
           case when coalesce(payload, '') = '' then 'no_body' when doc is null then 'not_object'
                else 'bad_fields' end as reason,
           if(doc is null, null, faults) as bad_columns
    from answers where not well_formed
"""


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payloads as date-partitioned JSON Lines, then audit all lines by poll date and city."""
    scratch_dir = new_scratch_path(spark, "json-lines")
    write_json_lines(scan_table(spark, data_dir, RESPONSES), f"{scratch_dir}/landing")
    return ingest.audit_landed_lines(
        spark, f"{scratch_dir}/landing", f"{scratch_dir}/audit"
    )


READ_LANDED_FILES_SQL = rf"""
    with api_responses as (
        select * replace (regexp_replace(payload, '[\r\n]', ' ', 'g') as payload)
        from main.api_responses where payload != ''
    ),
    lines as ({sql.WITH_RESPONSES} select * from answers)
    select polled_at::date as poll_date, if(well_formed, city_id, null) as city_id, count(*) as line_count,
           count(distinct dt) filter (well_formed) as readings,
           min(dt) filter (well_formed) as first_dt, max(dt) filter (well_formed) as last_dt,
           (sum(rain_1h) filter (well_formed))::decimal(28, 4) as rain_sum,
           (sum(snow_1h) filter (well_formed))::decimal(28, 4) as snow_sum
    from lines group by 1, 2
"""
