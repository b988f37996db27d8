"""Jobs that compute approximate results from compact sketches instead of the full data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics import estimates
from tillwatch.operators.bloom import BloomFilter
from tillwatch.operators.fraud_history import get_defrauded_cards
from tillwatch.sources.dataset import Dataset
from tillwatch.storage.files import write_folder
from tillwatch.storage.scratch import resolve_output_path


def approx_cards_per_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per terminal, i.e. how many cards a breach of that terminal would expose."""
    return estimates.estimate_cards_per_terminal(Dataset(spark, data_dir).backlog)


def approx_weekly_active_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``daily_sketches`` of active cards per state, and use them to estimate trailing-week active cards."""
    data = Dataset(spark, data_dir)
    sketches = estimates.build_daily_card_sketches(data.backlog, data.postcodes)
    return estimates.estimate_weekly_active_cards(
        write_folder(sketches, f"{resolve_output_path(spark, out_dir)}/daily_sketches")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of genuine payment amounts per state, to help set limits for cards without history."""
    data = Dataset(spark, data_dir)
    return estimates.estimate_amount_quantiles(data.ledger, data.postcodes)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards and terminals that account for at least 1% of all payments."""
    return estimates.find_heavy_hitters(Dataset(spark, data_dir).backlog)


def approx_fraud_history_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of defrauded cards to ``fraud_filter``, and use it to pre-screen the backlog's cards."""
    data = Dataset(spark, data_dir)
    path = f"{resolve_output_path(spark, out_dir)}/fraud_filter"
    BloomFilter.build(get_defrauded_cards(data.ledger), "card_id").save(path)
    cards = (
        data.backlog.filter(F.isnotnull("card_id"))
        .groupBy("card_id")
        .agg(F.count("*").alias("n_txns"))
    )
    return BloomFilter.load(spark, path).probe(cards, "card_id", "maybe_history")
