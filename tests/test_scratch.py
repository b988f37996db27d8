"""Test that each cache is scoped to the context manager that created it."""

from pyspark.sql import functions as F

from tillwatch.storage.scratch import cached, cached_counting


def test_cache_is_eager_and_survives_unpersist_of_identical_plan(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_calls(value: int) -> int:
        udf_calls.add(1)
        return value

    df = spark.range(5, numPartitions=2).select(count_calls("id").alias("id"))
    with cached_counting(df) as (cached_df, row_count):
        assert row_count == udf_calls.value == 5
        with cached(df):
            assert udf_calls.value == 10
        assert cached_df.join(cached_df, "id").count() == 5
        assert udf_calls.value == 10
    assert not cached_df.storageLevel.useMemory
