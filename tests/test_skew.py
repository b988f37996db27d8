"""Test that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tillwatch.operators.ordered import (
    last_before,
    max_before,
    sum_before,
    with_lookback,
    with_running_aggregates,
)
from tillwatch.operators.sizing import compute_slice_boundaries, slice_number
from tillwatch.operators.skew import (
    CHUNK_COL,
    split_hot_keys,
    find_hot_keys,
    salted_lookup_join,
)

ROW_COUNT = 3000


@pytest.fixture
def rows(strained):
    """Return skewed data: key 0 has 1/3 of the rows (mostly tied on `moment`), key -1 has 1/6, most values are null."""
    return strained.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN -1 ELSE 1 + id % 97 END AS key",
        "if(id % 10 = 0, hash(id), 0) AS moment",
        "id AS seq",
        "if(id % 101 < 2, hash(id) % 1000, NULL) AS value",
    )


def test_find_hot_keys_returns_only_frequent_keys(rows):
    assert set(find_hot_keys(rows, "key", "seq").pieces) == {0, -1}
    assert not find_hot_keys(rows.filter("key > 0"), "key", "seq")
    assert not find_hot_keys(rows.filter("key IS NULL"), "key", "seq")


def test_split_hot_keys_produces_small_ordered_chunks(rows):
    chunked_df = split_hot_keys(rows, "key", ["moment", "seq"]).rows
    assert_rows_equal(chunked_df.drop(CHUNK_COL), rows)
    assert (
        max(
            row["count"]
            for row in chunked_df.groupBy("key", CHUNK_COL).count().collect()
        )
        < ROW_COUNT / 20
    )
    is_out_of_order = F.col(CHUNK_COL) < F.lag(CHUNK_COL).over(
        Window.partitionBy("key").orderBy("moment", "seq")
    )
    assert chunked_df.withColumn("falls", is_out_of_order).filter("falls").isEmpty()


def test_running_aggregates_match_native_window_functions(rows):
    value = F.col("value")
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("moment", "seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumns(
        {
            "total": F.coalesce(F.sum(value).over(preceding_rows), F.lit(0)),
            "greatest": F.max(value).over(preceding_rows),
            "latest": F.last(value, ignorenulls=True).over(preceding_rows),
        }
    )
    aggregates = {
        "total": sum_before(value),
        "greatest": max_before(value),
        "latest": last_before(value),
    }
    assert_rows_equal(
        with_running_aggregates(rows, "key", ["moment", "seq"], **aggregates),
        expected_df,
    )


@pytest.mark.parametrize("reach", [0, 1, 150])
def test_lookback_matches_native_window_functions_across_multiple_chunks(rows, reach):
    def build_columns(window):
        return {
            "lagged": F.lag("seq", reach).over(window),
            "moving": F.sum("seq").over(window.rowsBetween(-reach, 0)),
        }

    expected_df = rows.withColumns(
        build_columns(Window.partitionBy("key").orderBy("moment", "seq"))
    )
    assert_rows_equal(
        with_lookback(rows, "key", ["moment", "seq"], reach, build_columns), expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_with_hot_null_key(strained, rows, how):
    rows = rows.withColumn("key", F.nullif("key", F.lit(-1)))
    lookup_df = strained.range(0, 120, 2).selectExpr("id AS key", "id * 10 AS detail")
    assert set(find_hot_keys(rows, "key", "seq").pieces) == {0, None}
    assert_rows_equal(
        salted_lookup_join(rows, lookup_df, "key", how),
        rows.join(lookup_df, "key", how),
    )


def test_sampled_slice_boundaries_produce_balanced_slices(spark, monkeypatch):
    monkeypatch.setattr("tillwatch.operators.sizing.UNSAMPLED_BYTES", 0)
    df = spark.range(50_000)
    sort_key = F.col("id") * F.col("id")
    counts = (
        df.groupBy(slice_number(sort_key, compute_slice_boundaries(df, sort_key, 5)))
        .count()
        .collect()
    )
    assert dict(counts) == pytest.approx(dict.fromkeys(range(5), 10_000), rel=0.25)
