from pyspark.sql.functions import col, rpad

from obsmart.llm.tasks import BATCH_BYTES, BATCH_SETTING, map_batches

MEBIBYTE = 1 << 20


def get_batch_row_counts(spark, num_rows: int, row_bytes: int) -> list[int]:
    texts_df = spark.range(num_rows, numPartitions=1).select(
        rpad(col("id").cast("string"), row_bytes, "x")
    )
    counts_df = map_batches(
        texts_df, lambda batches: ([[len(batch)]] for batch in batches), "rows long"
    )
    return [count for (count,) in counts_df.collect()]


def test_batches_of_long_texts_stay_within_byte_limit(spark):
    spark.conf.unset(BATCH_SETTING)
    counts = get_batch_row_counts(spark, 40, MEBIBYTE)
    assert sum(counts) == 40 and max(counts) * MEBIBYTE <= BATCH_BYTES


def test_respects_session_batch_limit_without_dropping_oversized_rows(spark, setting):
    setting(BATCH_SETTING, 1000)
    assert get_batch_row_counts(spark, 3, 5000) == [1, 1, 1]
