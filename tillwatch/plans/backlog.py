"""Batch jobs that score the backlog of stored payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics.verdicts import build_audit_trail
from tillwatch.config import ControlChart, Limits
from tillwatch.operators.cards import (
    join_ratings_as_of_arrival,
    parse_profiles,
    upsert_card_state,
)
from tillwatch.operators.control_limits import with_recent_amounts
from tillwatch.operators.enrich import (
    enrich_from_snapshot,
    geocode_pairs,
    join_profiles,
)
from tillwatch.operators.fraud_history import compute_prior_fraud
from tillwatch.operators.payments import (
    filter_invalid_payments,
    filter_valid_payments,
    validate_payments,
)
from tillwatch.operators.rules import classify, with_rule_flags
from tillwatch.operators.scoring import (
    SCORING_COLUMNS,
    score_with_moving_limits,
    score_with_running_stats,
    score_history,
)
from tillwatch.operators.sizing import (
    iter_slices,
    compute_slice_boundaries,
    slice_number,
)
from tillwatch.operators.skew import sample_predicate
from tillwatch.sources.dataset import Dataset
from tillwatch.storage.cuts import SliceBoundaryStore
from tillwatch.storage.files import write_folder, write_folders
from tillwatch.storage.scratch import materialize, resolve_output_path
from tillwatch.storage.store import Store, writing_to
from tillwatch.storage.tables import Table


def compute_backlog_verdicts(
    data: Dataset, limits: Limits, *extra_columns: str
) -> DataFrame:
    """Return verdicts for all valid backlog rows, keeping ``extra_columns`` alongside the scoring columns."""
    return score_history(
        data.payments.select(*SCORING_COLUMNS, *extra_columns),
        data.profiles,
        data.postcodes,
        limits,
    )


def compute_verdicts_with_stats(data: Dataset, limits: Limits) -> DataFrame:
    """Return verdicts for all valid backlog rows, with running statistics over each card's prior payments."""
    return score_with_running_stats(
        data.payments.select(*SCORING_COLUMNS), data.profiles, data.postcodes, limits
    )


def process_backlog(data: Dataset, store: Store, limits: Limits) -> None:
    """Score the backlog against the store's card table and apply the verdicts. Completed steps are skipped."""
    batch_label = "backlog"
    journal = store.journal(batch_label)
    if not journal.verdicts.has(batch_label):
        invalid = filter_invalid_payments(data.backlog)
        Table(data.spark, f"{journal.path}/invalid_rows", invalid.schema).append(
            invalid, batch_label
        )
        journal.record(
            score_history(
                data.payments,
                parse_profiles(store.cards.read()),
                data.postcodes,
                limits,
            ),
            batch_label,
        )
    store.apply(journal.verdicts.read_batch(batch_label), batch_label)


def score_backlog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Classify each valid backlog payment by card score, spending limit and travel speed since the last genuine use.

    Writes results to ``verdicts`` and invalid rows to ``quarantine`` with their rejection reason.
    """
    data = Dataset(spark, data_dir)
    quarantine_candidates, sample = data.backlog, None
    if (is_sampled := sample_predicate(data.backlog, "card_id", "seq")) is not None:
        # Extract the invalid rows and the hot key detection sample in a single scan.
        validated = validate_payments(data.backlog)
        quarantine_candidates = materialize(
            validated.filter(F.isnotnull("reject_reason") | is_sampled).select(
                *data.backlog.columns
            )
        )
        sample = filter_valid_payments(quarantine_candidates)
    payments = data.payments.select(*SCORING_COLUMNS)
    scored = score_history(
        payments, data.profiles, data.postcodes, limits, sample=sample
    )
    verdicts, _ = write_folders(
        resolve_output_path(spark, out_dir),
        verdicts=scored.select(*SCORING_COLUMNS, "status", "reason"),
        quarantine=filter_invalid_payments(quarantine_candidates),
    )
    return verdicts


def score_backlog_in_slices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
    slices: int = 3,
) -> DataFrame:
    """Score the backlog incrementally in consecutive ``seq`` ranges, each starting from the stored card table.

    Each slice writes its verdicts and then its card updates, whose commit marker marks the slice as complete.
    Rerunning with the same ``out_dir`` reuses the slice boundaries and resumes at the first incomplete slice.
    """
    data = Dataset(spark, data_dir)
    seq = F.col("seq")
    with writing_to(spark, out_dir) as store:
        journal = store.initialise(data.cards).journal("slices")
        boundaries = SliceBoundaryStore(spark, f"{journal.path}/plan").recall(
            "plan", lambda: compute_slice_boundaries(data.backlog, seq, slices)
        )
        for i, payments in enumerate(
            iter_slices(data.payments, seq, boundaries), start=1
        ):
            batch_label = f"slice-{i}"
            if not store.cards.has(batch_label):
                cards = store.cards.read()
                verdicts = journal.record(
                    score_history(
                        payments, parse_profiles(cards), data.postcodes, limits
                    ),
                    batch_label,
                )
                store.cards.upsert(
                    upsert_card_state(cards, verdicts, changed_only=True), batch_label
                )

    slice_no = slice_number(seq, boundaries) + 1
    return journal.verdicts.read().select(
        "seq", slice_no.alias("slice_no"), "card_id", "status", "reason"
    )


def score_with_adaptive_limits(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = Limits(),
    chart: ControlChart = ControlChart(),
) -> DataFrame:
    """Score the backlog with control limits seeded from the ledger and updated after each genuine payment."""
    data = Dataset(spark, data_dir)
    profiles = with_recent_amounts(data.profiles, data.ledger, chart)
    verdicts = score_with_moving_limits(
        data.payments.select(*SCORING_COLUMNS), profiles, data.postcodes, limits, chart
    )
    return verdicts.select("seq", "card_id", "amount", "ucl", "status", "reason")


def verdict_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Write each verdict's deciding rule, prior card state, observed value and threshold to ``audit``."""
    audit_trail = build_audit_trail(
        compute_backlog_verdicts(Dataset(spark, data_dir), limits), limits
    )
    return write_folder(audit_trail, f"{resolve_output_path(spark, out_dir)}/audit")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every backlog row, valid or not, with the stored profile and the current and last-use coordinates."""
    data = Dataset(spark, data_dir)
    enriched = geocode_pairs(join_profiles(data.backlog, data.profiles), data.postcodes)
    profile_cols = ["has_profile", "score", "ucl", "last_postcode", "last_ts"]
    return enriched.select(
        "seq",
        "card_id",
        "postcode",
        *profile_cols,
        "last_lat",
        "last_lon",
        "lat",
        "lon",
    )


def rule_flags(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Evaluate each rule independently against the stored profiles, flagging every rule a payment triggers."""
    data = Dataset(spark, data_dir)
    flagged = with_rule_flags(
        enrich_from_snapshot(data.payments, data.profiles, data.postcodes), limits
    )
    return flagged.select(
        "seq",
        "card_id",
        "unknown_card",
        "new_card",
        "low_score",
        "over_ucl",
        "too_fast",
    )


def classify_on_snapshot(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Dry run: classify each payment against the profile snapshot, carrying no state between payments."""
    data = Dataset(spark, data_dir)
    verdicts = classify(
        enrich_from_snapshot(data.payments, data.profiles, data.postcodes), limits
    )
    return verdicts.select("seq", "card_id", "status", "reason")


def fraud_history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments whose card has fraud in the ledger, and count the frauds prior to each payment."""
    data = Dataset(spark, data_dir)
    return compute_prior_fraud(data.payments, data.ledger)


def profile_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the score and limit as of each payment's arrival time, for disputes and backtests."""
    data = Dataset(spark, data_dir)
    return join_ratings_as_of_arrival(data.backlog, data.cards, data.puts)
