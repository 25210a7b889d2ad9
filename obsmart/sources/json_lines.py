"""Read and write payloads as JSON Lines files partitioned by poll date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace, when

from obsmart.functions.localtime import local_date
from obsmart.sources import files

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def write_json_lines(responses: DataFrame, path: str) -> None:
    """Append each distinct response with a non-empty payload, replacing line breaks with spaces.

    A single shuffle both co-locates duplicates and range-partitions the responses by date and ID, so
    the number of output files is roughly the number of tasks plus the number of dates.
    """
    payloads = responses.select(
        local_date(col("polled_at")).alias("poll_date"), "response_id", "payload"
    )
    deduplicated = (
        payloads.filter("payload != ''")
        .repartitionByRange("poll_date", "response_id")
        .distinct()
    )
    line = replace(replace("payload", lit("\r"), lit(" ")), lit("\n"), lit(" "))
    # Readers strip a byte order mark at the start of a file. A leading space preserves it on any line.
    line = when(
        col("payload").startswith(_BYTE_ORDER_MARK), concat(lit(" "), line)
    ).otherwise(line)
    files.create_append_writer(
        deduplicated.select("poll_date", line.alias("value"))
    ).partitionBy("poll_date").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as a `payload`, with its `poll_date` and source `file`."""
    lines = spark.read.schema("value string").text(path)
    # `poll_date` comes from partition discovery, so the column is missing until the first line is written.
    poll_date_expr = "poll_date" if "poll_date" in lines.columns else "null"
    return lines.selectExpr(
        f"date({poll_date_expr}) as poll_date",
        "_metadata.file_path as file",
        "value as payload",
    )
