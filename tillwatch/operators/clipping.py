"""Outlier-resistant control limits using iterative sigma clipping: drop amounts above the limit until none remain.

Clipping only removes a card's largest amounts, so each pass needs just the card's totals and the top N amounts
in its histogram, both of which are reduced before the shuffle. A pass can run many clipping rounds on those
amounts. Another pass over the remaining amounts is needed only for cards whose entire top N was clipped.
Most cards have no outliers, which can be determined from their totals alone.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.control import square
from tillwatch.operators.keyed import latest_per_key
from tillwatch.operators.rules import filter_genuine
from tillwatch.operators.skew import salted_lookup_join
from tillwatch.storage.scratch import materialize, materialize_and_count

AMOUNTS_PER_PASS = 1000
ROUNDING_MARGIN = 1e-12

CLIP_RESULT_SCHEMA = "card_id long, n_kept long, n_dropped long, n_rounds long, ucl double, cutoff long, settled boolean"


def compute_clipped_limits(
    ledger: DataFrame, factor: int = 3, amounts_per_pass: int = AMOUNTS_PER_PASS
) -> DataFrame:
    """Compute each card's limit over all its genuine amounts, clipping outliers until convergence.

    ``n_rounds`` counts the rounds that dropped at least one amount. ``amounts_per_pass`` affects only performance.
    """
    entries = filter_genuine(ledger).filter(F.isnotnull("card_id"))
    histogram = materialize(
        entries.groupBy("card_id", "amount").agg(F.count("*").alias("copies"))
    )
    unclipped_limits = materialize(_compute_unclipped_limits(histogram, factor))
    pass_results = [unclipped_limits.filter("settled")]
    histogram = salted_lookup_join(
        histogram,
        unclipped_limits.filter(~F.col("settled")),
        "card_id",
        "left_semi",
        row_id="amount",
    )
    while True:
        result, n_unconverged = materialize_and_count(
            _clip_top_amounts(histogram, factor, amounts_per_pass), ~F.col("settled")
        )
        pass_results.append(result)
        if not n_unconverged:
            break
        cutoffs = result.filter(~F.col("settled")).select("card_id", "cutoff")
        remaining = salted_lookup_join(
            histogram, cutoffs, "card_id", "inner", row_id="amount"
        )
        histogram = materialize(
            remaining.filter(F.col("amount") <= F.col("cutoff")).drop("cutoff")
        )

    results_by_card = reduce(DataFrame.unionByName, pass_results).groupBy("card_id")
    return results_by_card.agg(
        F.min("n_kept").alias("n_kept"),
        (F.max(F.col("n_kept") + F.col("n_dropped")) - F.min("n_kept")).alias(
            "n_dropped"
        ),
        F.sum("n_rounds").cast("int").alias("n_rounds"),
        F.max(F.when(F.col("settled"), F.col("ucl"))).alias("ucl"),
    )


def _aggregate_histogram(histogram: DataFrame, *extra_aggs: Column) -> DataFrame:
    amount = F.col("amount")
    frequency = F.col("copies").cast("decimal(19,0)")
    return histogram.groupBy("card_id").agg(
        F.sum("copies").alias("count"),
        F.sum(amount * frequency).alias("total"),
        F.sum(square(amount) * frequency).alias("squares"),
        *extra_aggs,
    )


def _compute_unclipped_limits(histogram: DataFrame, factor: int) -> DataFrame:
    """Compute each card's unclipped limit, marking it ``settled`` if the largest amount is safely within it."""
    count, total = F.col("count"), F.col("total")
    scaled_threshold = factor * F.sqrt(
        F.try_multiply(count, F.col("squares")) - F.try_multiply(total, total)
    )
    scaled_deviation = count.cast("decimal(19,0)") * F.col("largest") - total
    return _aggregate_histogram(histogram, F.max("amount").alias("largest")).select(
        "card_id",
        count.alias("n_kept"),
        F.lit(0).alias("n_dropped"),
        F.lit(0).alias("n_rounds"),
        ((total + scaled_threshold) / count).alias("ucl"),
        F.col("largest").alias("cutoff"),
        (scaled_deviation <= scaled_threshold * (1 - ROUNDING_MARGIN))
        .eqNullSafe(True)
        .alias("settled"),
    )


def _clip_top_amounts(histogram: DataFrame, factor: int, top_n: int) -> DataFrame:
    totals = _aggregate_histogram(histogram)
    top_amounts = (
        latest_per_key(histogram, ["card_id"], ["amount"], top_n)
        .groupBy("card_id")
        .agg(F.array_sort(F.collect_list(F.struct("amount", "copies"))).alias("top"))
    )

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pylist(
                [_clip_card(factor, **card) for card in batch.to_pylist()]
            )

    cards = totals.join(top_amounts, "card_id").select(
        *totals.columns, F.col("top.amount").alias("amounts"), "top.copies"
    )
    return cards.mapInArrow(clip_batches, CLIP_RESULT_SCHEMA)


def _clip_card(
    factor: int,
    card_id: int,
    count: int,
    total,
    squares,
    amounts: list[int],
    copies: list[int],
) -> dict:
    """Clip outliers from one card's largest ``amounts``, which must be sorted in ascending order.

    Python integers keep the result exact when count times the sum of squares exceeds 38 digits.
    """
    n_kept = count
    total = int(total)
    squares = int(squares)
    n_rounds = 0
    while amounts:
        radicand = factor**2 * (n_kept * squares - total * total)
        cutoff = (total + math.isqrt(radicand)) // n_kept
        limit = (total + math.sqrt(radicand)) / n_kept
        if amounts[-1] <= cutoff:
            break
        n_rounds += 1
        while amounts and amounts[-1] > cutoff:
            amount, frequency = amounts.pop(), copies.pop()
            n_kept = n_kept - frequency
            total = total - frequency * amount
            squares = squares - frequency * amount * amount
    return {
        "card_id": card_id,
        "n_kept": n_kept,
        "n_dropped": count - n_kept,
        "n_rounds": n_rounds,
        "ucl": limit,
        "cutoff": cutoff,
        "settled": bool(amounts),
    }
