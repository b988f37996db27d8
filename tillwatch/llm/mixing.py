"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame functions.

If a source's target is 2.4 times its size, each of its documents gets two guaranteed copies and the remaining 0.4
is sampled without replacement. Each document gets an inclusion probability proportional to its importance and a
uniform random value, and is ranked by the odds of that value divided by its inclusion odds. The sample takes the
lowest ranks, up to a predetermined size.

Planning shuffles only a few numbers per document. The plan has one row per source, so applying it does not shuffle
text as long as that table can be broadcast.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.running import with_exclusive_prefix_sums
from tillwatch.operators.sizing import estimate_input_bytes
from tillwatch.operators.skew import salted_lookup_join
from tillwatch.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Broadcast a materialized source table up to this size. Larger tables use a shuffle join with hot keys salted.
MAX_BROADCAST_BYTES = 8 * 2**20


@dataclass(frozen=True)
class DocumentSampler:
    """Computes each document's size, importance and random odds, independently of other documents.

    Attributes:
        importance: a document's sampling weight relative to others from the same source. If it is null, NaN,
            infinite or not positive, the document gets only its guaranteed copies. Defaults to
            ``ceil(sqrt(size))``, which mildly favors long contexts.
        seed: random seed; change it to draw a different sample.
    """

    importance: Column | None = None
    seed: int = 0

    def tickets(self, documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), F.col("doc_id").cast("long"), "text"), 12
        )
        uniform = (hash_bits + 0.5) / 2**52
        doc_stats = documents.select(
            *passthrough_cols,
            source_key().alias("source_key"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            (uniform / (1 - uniform)).alias("random_odds"),
            _positive_or_zero(F.lit(self.importance)).alias("importance"),
        )
        if self.importance is None:
            return doc_stats.withColumn(
                "importance", F.ceil(F.sqrt("size")).cast("double")
            )
        return doc_stats


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing sources.

    Attributes:
        sources: materialized table of each source's target, guaranteed copies and rank cutoff.
        tickets: materialized table of each planned document's size, importance and random odds.
        lottery: the sampler that produced ``tickets``.
    """

    sources: DataFrame
    tickets: DataFrame
    lottery: DocumentSampler

    def allocation(self) -> DataFrame:
        """Return the planned allocation for each document.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``inclusion``, ``copies`` and ``taken``.
        """
        planned = _join_sources(self.tickets, self.sources).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            _inclusion_probability().alias("inclusion"),
            _copy_count().alias("copies"),
        )
        return planned.withColumn("taken", F.col("copies") * F.col("size"))

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of ``documents`` repeated unchanged according to its copy count."""
        planned = _join_sources(
            self.lottery.tickets(documents, F.struct("*").alias("row")), self.sources
        )
        return planned.select(
            "row", F.explode(F.array_repeat(F.lit(0), _copy_count()))
        ).select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    fixed: Literal["words", "documents"] = "words",
    lottery: DocumentSampler = DocumentSampler(),
) -> MixPlan:
    """Plan a copy count for each document (``doc_id``, ``text``, ``source``) so that sources meet their weights.

    Args:
        weights: rows of ``source`` and ``weight``. Sources without a positive weight are excluded. If a source
            has several weights, the maximum is used.
        share: target word count of the mix, as a multiple of the word count of ``documents``.
        max_copies: cap on each source's target, as a multiple of its size. The excess is redistributed to the
            other sources by weight, and the mix falls short only if all of them reach the cap.
        fixed: the unit in which each source's sample size is fixed. With "words", a source misses its target by at
            most half its longest document. With "documents", the document count is the rounded sum of the inclusion
            probabilities, and the word count meets the target on average.

    A null source is treated as a separate source. Null or blank text has size 0 and is never selected. Every row is
    counted, even with a null id. Rows with the same id and text get the same random value, so they are sampled
    together or not at all. Empty input yields an empty mix. The result is independent of partitioning and row order.
    """
    if share < 0 or max_copies < 1 or fixed not in ("words", "documents"):
        raise ValueError(
            "share must not be negative, max_copies must be at least 1, and fixed words or documents"
        )
    doc_stats = materialize(lottery.tickets(documents, F.col("doc_id")))
    sizes_by_importance = materialize(
        doc_stats.groupBy("source_key", "importance").agg(F.sum("size").alias("size"))
    )
    sources = materialize(
        _compute_source_targets(sizes_by_importance, weights, share, max_copies)
    )

    # Scale importance to inclusion probabilities, capped at 1, so the expected word count equals sample_words.
    candidates = sizes_by_importance.selectExpr(
        "source_key", "importance * size AS rate", "size AS cap"
    )
    scales = _compute_water_filling_levels(
        candidates,
        sources.select("source_key", F.col("sample_words").alias("amount")),
        "source_key",
    )
    sources = materialize(
        sources.join(scales.withColumnRenamed("level", "scale"), "source_key", "left")
    )

    rank_cutoffs = _compute_rank_cutoffs(
        _join_sources(doc_stats, sources),
        F.col("size") if fixed == "words" else F.lit(1),
    )
    return MixPlan(
        materialize(sources.join(rank_cutoffs, "source_key", "left")),
        doc_stats,
        lottery,
    )


def source_key() -> Column:
    """Return ``source`` as a non-null join key that sorts by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _compute_source_targets(
    sizes_by_importance: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target, guaranteed copies and remaining words to sample."""
    source_weights = weights.groupBy(source_key().alias("source_key")).agg(
        F.max(_positive_or_zero(F.col("weight"))).alias("rate")
    )
    sources = materialize(
        sizes_by_importance.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .withColumns({"cap": F.col("source_size") * max_copies, "corpus": F.lit(0)})
    )
    budget = sources.groupBy("corpus").agg(
        (F.sum("source_size") * float(share)).alias("amount")
    )
    level_row = _compute_water_filling_levels(sources, budget, "corpus").first()
    target = F.least(
        F.coalesce("rate", F.lit(0.0)) * (level_row.level if level_row else 0.0),
        F.col("cap").cast("double"),
    )
    guaranteed_copies = F.coalesce(
        F.floor(F.try_divide(target, "source_size")), F.lit(0)
    ).cast("int")
    return sources.select(
        "source_key",
        "source_size",
        target.alias("target"),
        guaranteed_copies.alias("certain_copies"),
        (target - guaranteed_copies * F.col("source_size")).alias("sample_words"),
    )


def _compute_water_filling_levels(
    items: DataFrame, budgets: DataFrame, key: str
) -> DataFrame:
    """For each key, find the ``level`` at which ``least(cap, level * rate)`` over its items sums to its ``amount``.

    Items saturate in order of cap / rate. Assuming that all items before a given one are saturated yields a lower
    bound on the level. The assumption holds for one of the items, so the maximum of these bounds is the solution.
    """
    breakpoints = materialize(
        items.filter(F.col("rate") > 0)
        .groupBy(key, (F.col("cap") / F.col("rate")).alias("full_at"))
        .agg(F.sum("rate").alias("rate"), F.sum("cap").alias("cap"))
    )
    capacities = (
        breakpoints.groupBy(key).agg(F.sum("cap").alias("room")).join(budgets, key)
    )
    prefix_sums = with_exclusive_prefix_sums(
        breakpoints,
        [key],
        [F.desc("full_at")],
        later_caps=F.col("cap"),
        later_rates=F.col("rate"),
    )
    saturated_capacity = F.col("room") - F.col("cap") - F.col("later_caps")
    level = (F.col("amount") - saturated_capacity) / (
        F.col("rate") + F.col("later_rates")
    )
    return (
        _join_stored(prefix_sums, materialize(capacities), key, "full_at")
        .groupBy(key)
        .agg(F.max(level).alias("level"))
    )


def _compute_rank_cutoffs(planned: DataFrame, measure: Column) -> DataFrame:
    """For each source, find the Pareto rank at which the cumulative ``measure`` is closest to its expected total."""
    ranks = materialize(
        planned.filter((_inclusion_probability() > 0) & (F.col("size") > 0))
        .groupBy("source_key", _pareto_rank().alias("rank"))
        .agg(
            F.sum(measure).alias("measure"),
            F.sum(measure * _inclusion_probability()).alias("expected"),
        )
    )
    quotas = materialize(
        ranks.groupBy("source_key").agg(
            F.sum(F.col("expected").cast("decimal(28,9)")).alias("quota")
        )
    )
    prefix_sums = with_exclusive_prefix_sums(
        ranks.drop("expected"), ["source_key"], ["rank"], before=F.col("measure")
    )
    return (
        _join_stored(prefix_sums, quotas, "source_key", "rank")
        .filter(F.col("before") + F.col("measure") / 2 <= F.col("quota"))
        .groupBy("source_key")
        .agg(F.max("rank").alias("last_rank"))
    )


def _join_sources(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    return _join_stored(doc_stats, sources, "source_key", "random_odds")


def _join_stored(
    df: DataFrame, lookup_df: DataFrame, join_key: str, row_id_col: str
) -> DataFrame:
    if estimate_input_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), join_key)
    return salted_lookup_join(df, lookup_df, join_key, "inner", row_id_col)


def _inclusion_probability() -> Column:
    return F.least(F.coalesce("scale", F.lit(0.0)) * F.col("importance"), F.lit(1.0))


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds: 0 if the inclusion probability is 1, null if it is 0."""
    return F.try_divide(
        F.col("random_odds") * (1 - _inclusion_probability()), _inclusion_probability()
    )


def _copy_count() -> Column:
    sampled = F.when(_pareto_rank() <= F.col("last_rank"), 1).otherwise(0)
    return F.when(F.col("size") > 0, F.col("certain_copies") + sampled).otherwise(0)


def _positive_or_zero(value: Column) -> Column:
    value = value.cast("double")
    return F.when((value > 0) & (value < float("inf")), value).otherwise(0.0)
