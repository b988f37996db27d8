"""Fraud exposure in the ledger, aggregated by month, region, terminal and member."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.aggregates import sum_if
from tillwatch.functions.times import parse_event_time
from tillwatch.operators.enrich import join_known_states, with_region
from tillwatch.operators.keyed import top_n_per_key
from tillwatch.operators.rules import filter_genuine_or_fraud, is_fraud, is_genuine

ALL_REGIONS = "(all)"


def compute_monthly_totals(published_ledger: DataFrame) -> DataFrame:
    """Compute control totals for each ``txn_month`` of a published ledger."""
    return published_ledger.groupBy("txn_month").agg(
        F.count("*").alias("n_entries"),
        F.sum("amount").alias("total_amount"),
        F.count_if(is_genuine()).alias("n_genuine"),
        F.count_if(is_fraud()).alias("n_fraud"),
        F.count_distinct("card_id").alias("n_cards"),
    )


def aggregate_fraud_by_postcode(ledger: DataFrame) -> DataFrame:
    """Aggregate GENUINE and FRAUD entries into an entry count, fraud count and fraud amount per postcode."""
    return (
        filter_genuine_or_fraud(ledger)
        .groupBy("postcode")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(is_fraud()).alias("n_fraud"),
            sum_if(is_fraud(), "amount").alias("fraud_amount"),
        )
    )


def rollup_fraud_by_region(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Compute the fraud rate per city, per state and overall."""
    measures = ["n_entries", "n_fraud", "fraud_amount"]
    level = (
        F.when(F.grouping("state_name") == 1, "total")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    return (
        with_region(
            aggregate_fraud_by_postcode(ledger), postcodes, "state_name", "city"
        )
        .rollup("state_name", "city")
        .agg(
            level.alias("region_level"), *(F.sum(name).alias(name) for name in measures)
        )
        .fillna(ALL_REGIONS, ["state_name", "city"])
        .select("region_level", "state_name", "city", *measures)
        .withColumn("fraud_rate", F.col("n_fraud") / F.col("n_entries"))
    )


def rank_terminals_by_fraud_rate(
    ledger: DataFrame, postcodes: DataFrame, top_n: int = 10, min_entries: int = 10
) -> DataFrame:
    """Return the ``top_n`` terminals by fraud rate in each state.

    A terminal needs at least one FRAUD entry and ``min_entries`` entries in the state to be ranked.
    """
    fraud_rates = (
        join_known_states(
            filter_genuine_or_fraud(ledger).filter(F.isnotnull("pos_id")), postcodes
        )
        .groupBy("state_name", "pos_id")
        .agg(F.count("*").alias("n_entries"), F.count_if(is_fraud()).alias("n_fraud"))
        .filter((F.col("n_entries") >= min_entries) & (F.col("n_fraud") > 0))
        .withColumn("fraud_rate", F.col("n_fraud") / F.col("n_entries"))
    )
    order_by = [F.desc("fraud_rate"), F.desc("n_entries"), F.asc("pos_id")]
    ranked = top_n_per_key(fraud_rates, ["state_name"], order_by, top_n, "risk_rank")
    return ranked.select(
        "state_name", "risk_rank", "pos_id", "n_entries", "n_fraud", "fraud_rate"
    )


def compute_member_totals(ledger: DataFrame) -> DataFrame:
    """Compute each member's genuine and fraudulent spending across all their cards."""
    # Pre-aggregating by card gives both distinct counts without Spark's Expand operator tripling the rows.
    per_card = ledger.groupBy("member_id", "card_id").agg(
        F.count("*").alias("n_entries"),
        F.count_if(is_fraud()).alias("n_fraud"),
        sum_if(is_genuine(), "amount").alias("genuine_amount"),
        sum_if(is_fraud(), "amount").alias("fraud_amount"),
        F.max(F.when(is_fraud(), parse_event_time(F.col("transaction_dt")))).alias(
            "last_fraud_ts"
        ),
    )
    return per_card.groupBy("member_id").agg(
        F.sum("n_entries").alias("n_entries"),
        F.count("card_id").alias("n_cards"),
        F.sum("genuine_amount").alias("genuine_amount"),
        F.sum("fraud_amount").alias("fraud_amount"),
        F.count(F.when(F.col("n_fraud") > 0, F.col("card_id"))).alias("n_fraud_cards"),
        F.max("last_fraud_ts").alias("last_fraud_ts"),
    )
