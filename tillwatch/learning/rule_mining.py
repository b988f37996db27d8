"""Interpretable rule mining by sequential covering: grow a rule, remove the rows it covers, and repeat.

Spark counts the payments per bin under the conditions chosen so far. Only those aggregates, one row per
feature and bin, are collected to the driver to choose the next condition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.functions.aggregates import sum_if
from tillwatch.learning.features import FeatureBins

MAX_CONDITIONS = 3

# Minimum true positives and lift for a rule, both measured on the rows that earlier rules don't cover.
MIN_TRUE_POSITIVES = 5
MIN_LIFT = 3.0


@dataclass(frozen=True)
class Condition:
    """The predicate ``feature < edge`` or ``feature >= edge``. ``band`` is the index of the bin starting at ``edge``."""

    feature: str
    below: bool
    edge: float
    band: int

    def __str__(self) -> str:
        return f"{self.feature} {'<' if self.below else '>='} {self.edge}"

    def admits(self, bin_index: int | Column) -> bool | Column:
        return (
            (bin_index > 0) & (bin_index < self.band)
            if self.below
            else bin_index >= self.band
        )


Rule = tuple[Condition, ...]


def mine_rules(
    bin_counts: DataFrame, bins: FeatureBins, max_rules: int = 4
) -> list[Rule]:
    """Learn rules from the output of ``features.aggregate_by_bins`` and return them with the most useful first."""
    rules: list[Rule] = []
    while len(rules) < max_rules and (rule := _grow_rule(bin_counts, bins)):
        rules.append(rule)
        bin_counts = bin_counts.filter(~_matches(rule))
    return rules


def evaluate_rules(bin_counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Compute each rule's incremental coverage over earlier rules on the training and ``held_out`` sets.

    The ``rule`` column is a Spark SQL predicate on the feature columns and can be used directly as a filter.
    """
    rule_numbers = [
        F.when(_matches(rule), rule_no) for rule_no, rule in enumerate(rules, start=1)
    ]
    predicates = F.lit([" AND ".join(map(str, rule)) for rule in rules]).cast(
        "array<string>"
    )
    held_out = F.col("held_out")
    (held_out_frauds,) = bin_counts.agg(sum_if(held_out, "positives")).first()
    totals = (
        bin_counts.withColumn("rule_no", F.coalesce(*rule_numbers, F.lit(0)))
        .filter(F.col("rule_no") > 0)
        .groupBy("rule_no", F.get(predicates, F.col("rule_no") - 1).alias("rule"))
        .agg(
            sum_if(~held_out, "rows").alias("train_matched"),
            sum_if(~held_out, "positives").alias("train_caught"),
            sum_if(held_out, "rows").alias("test_matched"),
            sum_if(held_out, "positives").alias("test_caught"),
        )
    )
    return totals.withColumns(
        {
            "test_precision": F.try_divide("test_caught", "test_matched"),
            "test_recall": F.try_divide("test_caught", F.lit(held_out_frauds)),
        }
    )


def _matches(rule: Rule) -> Column:
    return reduce(
        and_,
        (condition.admits(F.col(condition.feature)) for condition in rule),
        F.lit(True),
    )


def _grow_rule(bin_counts: DataFrame, bins: FeatureBins) -> Rule:
    """Build a rule by greedily adding the condition with the highest information gain, as in Quinlan's FOIL.

    Returns an empty rule if the lift is below :data:`MIN_LIFT`.
    """
    rule: Rule = ()
    lift = 1.0
    while len(rule) < MAX_CONDITIONS:
        candidates = _generate_candidates(bin_counts.filter(_matches(rule)), bins)
        best = max(
            candidates,
            key=lambda candidate: candidate.caught * math.log(candidate.lift),
            default=None,
        )
        if best is None:
            break
        new = best.condition
        rule = (
            *(
                old
                for old in rule
                if (old.feature, old.below) != (new.feature, new.below)
            ),
            new,
        )
        lift *= best.lift
    return rule if lift >= MIN_LIFT else ()


class _CandidateCondition(NamedTuple):
    condition: Condition
    caught: int
    lift: float


def _generate_candidates(
    bin_counts: DataFrame, bins: FeatureBins
) -> Iterator[_CandidateCondition]:
    """Yield the conditions that raise the positive rate and cover at least :data:`MIN_TRUE_POSITIVES` positives."""
    histograms = (
        bin_counts.unpivot(["rows", "positives"], list(bins), "feature", "band")
        .groupBy("feature", "band")
        .agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
        .collect()
    )

    def sum_counts(rows: list[Row]) -> tuple[int, int]:
        return sum(row.rows for row in rows), sum(row.positives for row in rows)

    for feature, edges in bins.items():
        histogram = [row for row in histograms if row.feature == feature]
        total_rows, total_positives = sum_counts(histogram)
        for (bin_index, edge), below in product(
            enumerate(edges, start=2), (True, False)
        ):
            condition = Condition(feature, below, edge, bin_index)
            matched, positives = sum_counts(
                [row for row in histogram if condition.admits(row.band)]
            )
            if (
                positives >= MIN_TRUE_POSITIVES
                and positives * total_rows > total_positives * matched
            ):
                yield _CandidateCondition(
                    condition,
                    positives,
                    positives * total_rows / (total_positives * matched),
                )
