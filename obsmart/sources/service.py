"""Poll the service from the executors and write its responses to the feed.

A service is any picklable callable `(q, units, access_key) -> (http_status, payload)` that raises
when it gets no response. The functions that run in tasks are closures, so executors need not have
this package installed.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, spark_partition_id

from obsmart.functions.localtime import EPOCH, to_naive_utc, timestamp_ntz_literal
from obsmart.model import BOOLEAN, RESPONSES, TEXT
from obsmart.sources import files

Service = Callable[[str, str, str], tuple[int | None, str | None]]

UNITS = "metric"
_IDS_PER_POLL = 2**31


def create_http_service(url: str, timeout_seconds: float = 30.0) -> Service:
    """Create a service that sends one GET per location. HTTP error statuses are returned, not raised."""
    separator = "&" if "?" in url else "?"

    def fetch(q: str, units: str, access_key: str) -> tuple[int, str]:
        query = urllib.parse.urlencode({"q": q, "units": units, "appid": access_key})
        try:
            response = urllib.request.urlopen(
                url + separator + query, timeout=timeout_seconds
            )
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")

    return fetch


def fetch_payloads(
    locations: DataFrame,
    service: Service,
    access_key: str,
    feed_dir: str,
    polled_at: datetime,
    max_concurrent: int = 8,
) -> DataFrame:
    """Send one request per row of `locations`, write the responses to `feed_dir`, and read them back.

    The result has the `RESPONSES` columns, the requested `units`, and an `answered` flag. Failed
    requests are not retried and do not fail the job. At most `max_concurrent` requests run at
    once. A committed poll is never repeated, but a task that is lost before the commit (or run
    twice under `spark.speculation`) resends its requests. The access key never appears in query
    plans, rows or logs.
    """
    if max_concurrent < 1:
        raise ValueError("max_concurrent must be at least 1")
    spark = locations.sparkSession
    polled_at = to_naive_utc(polled_at).replace(microsecond=0)
    poll_dir = f"{str(feed_dir).rstrip('/')}/poll-{polled_at:%Y%m%dT%H%M%S}"

    existing_files = files.list_directory(spark, poll_dir)
    if "_SUCCESS" not in existing_files:
        if any(name.startswith("part-") for name in existing_files):
            raise FileExistsError(
                f"{poll_dir} holds part of a poll; poll again under a later time"
            )
        responses = _send_requests(
            _build_requests(locations, polled_at, max_concurrent), service, access_key
        )
        files.create_append_writer(
            responses.withColumns(
                {"polled_at": timestamp_ntz_literal(polled_at), "units": lit(UNITS)}
            )
        ).parquet(poll_dir)
    return spark.read.schema(
        RESPONSES.schema.add("units", TEXT).add("answered", BOOLEAN)
    ).parquet(poll_dir)


def _build_requests(
    locations: DataFrame, polled_at: datetime, num_partitions: int
) -> DataFrame:
    """Distribute locations evenly over `num_partitions` and assign each an ID that is unique across polls."""
    base_id = (polled_at - EPOCH) // timedelta(seconds=1) * _IDS_PER_POLL
    # Sort so that ID assignment is deterministic across task retries.
    partitioned_df = (
        locations.select("q").repartition(num_partitions).sortWithinPartitions("q")
    )
    index_in_partition = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return partitioned_df.select(
        (base_id + index_in_partition * num_partitions + spark_partition_id()).alias(
            "response_id"
        ),
        "q",
    )


def _send_requests(requests: DataFrame, service: Service, access_key: str) -> DataFrame:
    def try_fetch(q):
        try:
            status, payload = service(q, UNITS, access_key)
        except Exception:
            # Deliberately discard the error message: it may include a URL containing the access key.
            return False, None, None
        return True, status, payload

    def fetch_partition(batches):
        columns = (
            ("answered", pa.bool_()),
            ("http_status", pa.int32()),
            ("payload", pa.string()),
        )
        for batch in batches:
            results = [try_fetch(q) for q in batch["q"].to_pylist()]
            for index, (name, data_type) in enumerate(columns):
                batch = batch.append_column(
                    name, pa.array([result[index] for result in results], data_type)
                )
            yield batch

    schema = "response_id bigint, q string, answered boolean, http_status int, payload string"
    return requests.mapInArrow(fetch_partition, schema)
