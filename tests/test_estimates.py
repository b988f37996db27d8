"""Tests that estimates and samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, run_sql
from tillwatch.analytics.estimates import estimate_cards_per_terminal
from tillwatch.analytics.verdicts import sample_per_reason
from tillwatch.operators.bloom import BloomFilter
from tillwatch.plans import estimates, monitoring, reports


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def join_with_expected(result_df, input_dir, query, *join_keys):
    """Join each result row with its expected row from the SQL query, asserting that both sides have the same keys."""
    expected_by_key = {
        tuple(row[name] for name in join_keys): row
        for row in run_sql(input_dir, query).to_pylist()
    }
    rows = result_df.toArrow().to_pylist()
    assert sorted(tuple(row[name] for name in join_keys) for row in rows) == sorted(
        expected_by_key
    )
    return [
        row | expected_by_key[tuple(row[name] for name in join_keys)] for row in rows
    ]


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def assert_near_rank(value, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_cards_per_terminal(spark, folder):
    query = "SELECT pos_id, count(*) n, count(DISTINCT card_id) cards FROM card_txns WHERE pos_id NOTNULL GROUP BY 1"
    for row in join_with_expected(
        estimates.approx_cards_per_terminal(spark, folder), folder, query, "pos_id"
    ):
        assert (row["n_txns"], row["approx_cards"]) == (
            row["n"],
            approx_count(row["cards"]),
        )


def test_card_estimates_ignore_duplicates_row_order_and_null_cards(spark):
    txns_df = spark.range(1, 2**18, numPartitions=1).selectExpr(
        "floor(log2(id)) AS pos_id", "nullif(id, 1) AS card_id"
    )
    baseline_df = estimate_cards_per_terminal(txns_df)
    with_duplicates_df = estimate_cards_per_terminal(
        txns_df.union(txns_df).repartition(5)
    )
    assert_rows_equal(baseline_df.drop("n_txns"), with_duplicates_df.drop("n_txns"))
    assert dict(baseline_df.drop("n_txns").collect()) == {0: 0} | {
        bits: approx_count(2**bits) for bits in range(1, 18)
    }


def test_weekly_active_cards(spark, folder):
    query = """
        SELECT DISTINCT state_name, arrived_at::DATE AS arrival_date,
               count(DISTINCT card_id) OVER (PARTITION BY state_name, arrival_date) AS daily,
               count(DISTINCT card_id) OVER (PARTITION BY state_name ORDER BY arrival_date RANGE 6 PRECEDING) AS weekly
        FROM card_txns JOIN @places USING (postcode) WHERE card_id NOTNULL"""
    for row in join_with_expected(
        estimates.approx_weekly_active_cards(spark, folder),
        folder,
        query,
        "state_name",
        "arrival_date",
    ):
        assert row["approx_cards_1d"] == approx_count(row["daily"])
        assert row["approx_cards_7d"] == approx_count(row["weekly"])


def test_amount_quantiles(spark, folder):
    query = """
        SELECT state_name, list(amount ORDER BY amount) AS amounts
        FROM txn_ledger JOIN @places USING (postcode) WHERE status = 'GENUINE' GROUP BY 1"""
    for row in join_with_expected(
        estimates.approx_amount_quantiles(spark, folder), folder, query, "state_name"
    ):
        assert row["n_entries"] == len(row["amounts"])
        for percentile in (50, 95, 99):
            assert_near_rank(row[f"p{percentile}"], row["amounts"], percentile / 100)


def test_arrival_delay(spark, folder):
    query = """
        SELECT arrived_at::DATE AS arrival_date, list_sort(list(floor(epoch(arrived_at)) - epoch(event_ts))) AS delays
        FROM @decoded GROUP BY 1"""
    for row in join_with_expected(
        monitoring.approx_arrival_delay(spark, folder), folder, query, "arrival_date"
    ):
        assert (row["n_messages"], row["max_delay_s"]) == (
            len(row["delays"]),
            row["delays"][-1],
        )
        for percentile in (50, 99):
            assert_near_rank(
                row[f"p{percentile}_delay_s"], row["delays"], percentile / 100
            )


def test_heavy_hitters(spark, folder):
    query = """
        SELECT entity_kind, entity_id, count(*) AS approx_txns
        FROM (SELECT unnest(['card', 'terminal']) AS entity_kind, unnest([card_id, pos_id]) AS entity_id FROM card_txns)
        WHERE entity_id NOTNULL GROUP BY ALL HAVING 100 * approx_txns >= (SELECT count(*) FROM card_txns)"""
    assert_rows_equal(
        estimates.approx_heavy_hitters(spark, folder), run_sql(folder, query)
    )


def test_fraud_history_filter(spark, folder):
    query = """
        SELECT card_id, count(*) AS n, card_id IN (SELECT card_id FROM txn_ledger WHERE status = 'FRAUD') AS defrauded
        FROM card_txns WHERE card_id NOTNULL GROUP BY card_id"""
    rows = join_with_expected(
        estimates.approx_fraud_history_filter(spark, folder), folder, query, "card_id"
    )
    assert all(row["n_txns"] == row["n"] for row in rows)
    assert all(row["maybe_history"] for row in rows if row["defrauded"])
    false_positive_flags = [
        row["maybe_history"] for row in rows if not row["defrauded"]
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3


@pytest.mark.parametrize("members", [0, 50_000])
def test_saved_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path, members
):
    BloomFilter.build(spark.range(members), "id").save(str(tmp_path / "filter"))
    probed_df = BloomFilter.load(spark, str(tmp_path / "filter")).probe(
        spark.range(200_000), "id", "maybe"
    )
    is_member = F.col("id") < members
    true_positives, false_positives = (
        probed_df.where("maybe")
        .agg(F.count_if(is_member), F.count_if(~is_member))
        .first()
    )
    assert true_positives == members
    assert false_positives <= (0.002 * 150_000 if members else 0)


def test_review_sample(spark, folder):
    verdicts = run_sql(
        folder,
        "SELECT seq, card_id, amount, status, reason FROM @verdicts ORDER BY seq",
    ).to_pandas()
    sample = reports.review_sample(spark, folder).toArrow().to_pandas()
    assert len(sample.merge(verdicts)) == sample.seq.nunique() == len(sample)
    for reason, stratum in verdicts.groupby("reason"):
        stratum_sample = sample[sample.reason == reason]
        assert len(stratum_sample) == min(100, len(stratum))
        assert set(stratum_sample.sample_weight) == {len(stratum) / len(stratum_sample)}
        assert (
            len(stratum) < 200
            or 25 <= (stratum_sample.seq < stratum.seq.median()).sum() <= 75
        )


def test_review_sample_ignores_row_order(spark):
    columns = [
        "id AS seq",
        "id AS card_id",
        "1 AS amount",
        "'FRAUD' AS status",
        "id % 3 AS reason",
    ]
    verdicts_df = spark.range(2000).selectExpr(*columns)
    assert_rows_equal(
        sample_per_reason(verdicts_df),
        sample_per_reason(verdicts_df.orderBy(F.desc("seq")).repartition(3)),
    )
