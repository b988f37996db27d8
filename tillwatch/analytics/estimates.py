"""Approximate aggregations using sketches: bounded-size summaries built map-side and merged after the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import utc_date
from tillwatch.operators.enrich import join_known_states
from tillwatch.operators.rules import filter_genuine

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB, and far less for small sets.
HLL_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000


def estimate_cards_per_terminal(backlog: DataFrame) -> DataFrame:
    """Return the exact payment count and approximate distinct card count per terminal."""
    by_terminal = backlog.filter(F.isnotnull("pos_id")).groupBy("pos_id")
    approx_cards = _estimate_distinct_count(F.hll_sketch_agg("card_id", HLL_BITS))
    return by_terminal.agg(
        F.count("*").alias("n_txns"), approx_cards.alias("approx_cards")
    )


def build_daily_card_sketches(backlog: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active cards per state and arrival date."""
    enriched = join_known_states(backlog.filter(F.isnotnull("card_id")), postcodes)
    by_state_and_date = enriched.groupBy(
        "state_name", utc_date("arrived_at").alias("arrival_date")
    )
    return by_state_and_date.agg(F.hll_sketch_agg("card_id", HLL_BITS).alias("sketch"))


def estimate_weekly_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct card counts per state using only the daily sketches."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("state_name", F.date_add("arrival_date", "age").alias("arrival_date"))
        .agg(
            F.max(F.when(is_same_day, _estimate_distinct_count(F.col("sketch")))).alias(
                "approx_cards_1d"
            ),
            _estimate_distinct_count(F.hll_union_agg("sketch")).alias(
                "approx_cards_7d"
            ),
        )
        .filter(F.isnotnull("approx_cards_1d"))
    )


def estimate_amount_quantiles(ledger: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Estimate the median and the 95th and 99th percentiles of genuine payment amounts per state."""
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = F.percentile_approx(
        "amount", list(probabilities.values()), QUANTILE_ACCURACY
    )
    by_state = join_known_states(filter_genuine(ledger), postcodes).groupBy(
        "state_name"
    )
    return by_state.agg(
        F.count("*").alias("n_entries"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def find_heavy_hitters(backlog: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the cards and terminals that account for at least ``min_share`` of all rows.

    A frequent-items sketch returns at most 2 / ``min_share`` candidates per column, with no false negatives.
    A second scan counts only those candidates, which avoids shuffling every card and terminal.
    """
    entity_cols = {"card": "card_id", "terminal": "pos_id"}
    candidates = backlog.freqItems(list(entity_cols.values()), min_share / 2).first()
    candidate_cols = [
        F.when(
            F.col(column).isin([value for value in values if value is not None]),
            F.col(column),
        ).alias(kind)
        for (kind, column), values in zip(entity_cols.items(), candidates)
    ]
    return (
        backlog.select(*candidate_cols)
        .unpivot([], list(entity_cols), "entity_kind", "entity_id")
        .filter(F.isnotnull("entity_id"))
        .groupBy("entity_kind", "entity_id")
        .agg(F.count("*").alias("approx_txns"))
        .filter(F.col("approx_txns") / max(1, backlog.count()) >= min_share)
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Return the cardinality estimate of a HyperLogLog sketch.

    The sketch is unioned with itself because only a merged sketch's estimate is independent of row order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
