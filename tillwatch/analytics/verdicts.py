"""Reports on the verdicts produced by ``scoring.score_history``.

Reports that track a card over time take the output of ``scoring.score_with_running_stats`` to avoid another sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.config import Limits
from tillwatch.functions.aggregates import sum_if
from tillwatch.functions.times import seconds_between, utc_date
from tillwatch.operators.enrich import with_speed
from tillwatch.operators.keyed import top_n_per_key
from tillwatch.operators.ledger import with_ledger_key
from tillwatch.operators.payments import with_charged_back
from tillwatch.operators.rules import filter_genuine_or_fraud, is_fraud, is_genuine
from tillwatch.operators.skew import salted_lookup_join
from tillwatch.schemas import FRAUD, GENUINE


def build_audit_trail(verdicts: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Return each verdict with the card's prior state and, for a breach, the observed value and threshold."""
    operands_by_reason = {
        "low_score": (F.col("score"), F.lit(limits.min_score)),
        "over_ucl": (F.col("amount"), F.col("ucl")),
        "too_fast": (F.col("speed_km_s"), F.lit(limits.max_speed)),
    }
    observed, threshold = (
        F.coalesce(
            *(
                F.when(F.col("reason") == reason, pair[i].cast("double"))
                for reason, pair in operands_by_reason.items()
            )
        )
        for i in (0, 1)
    )
    return with_speed(verdicts).select(
        "seq",
        "card_id",
        "status",
        "reason",
        F.col("last_postcode").alias("prior_postcode"),
        F.col("last_ts").alias("prior_ts"),
        observed.alias("observed"),
        threshold.alias("threshold"),
    )


def build_daily_summary(verdicts: DataFrame) -> DataFrame:
    """Aggregate payments, cards and amounts by event date and reason, with each reason's share of daily payments."""
    totals = verdicts.groupBy(
        utc_date("event_ts").alias("event_date"), "reason", "status"
    ).agg(
        F.count("*").alias("n_txns"),
        F.count_distinct("card_id").alias("n_cards"),
        F.sum("amount").alias("total_amount"),
    )
    return totals.withColumn(
        "share_of_day",
        F.col("n_txns") / F.sum("n_txns").over(Window.partitionBy("event_date")),
    )


def is_late() -> Column:
    """Check whether a payment arrived after a newer one for the same card. Requires the running stats columns."""
    return F.col("event_ts") < F.col("newest_ts")


def find_late_arrivals(verdicts: DataFrame) -> DataFrame:
    """Find payments that arrived out of order for their card, flagging those that moved ``last_ts`` backwards."""
    rewinds_state = is_genuine() & (F.col("event_ts") < F.col("last_ts"))
    return verdicts.filter(is_late()).select(
        "seq",
        "card_id",
        "event_ts",
        "status",
        "reason",
        seconds_between("event_ts", "newest_ts").alias("behind_s"),
        rewinds_state.eqNullSafe(True).alias("rewound_state"),
    )


def build_state_history(verdicts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each card's last postcode and time, with ``seq`` ranges and fraud counts."""
    # A row belongs to the version it was scored against; a genuine row closes that version and opens the next.
    versions = F.explode(
        F.sequence(
            "genuine_before", F.col("genuine_before") + is_genuine().cast("long")
        )
    )
    opens_version = F.col("version_no") > F.col("genuine_before")
    return (
        verdicts.withColumn("version_no", versions)
        .filter(F.col("version_no") > 0)
        .groupBy("card_id", "version_no")
        .agg(
            F.min("seq").alias("from_seq"),
            F.max(F.when(is_genuine() & ~opens_version, F.col("seq"))).alias("to_seq"),
            F.max(F.when(opens_version, F.col("postcode"))).alias("last_postcode"),
            F.max(F.when(opens_version, F.col("event_ts"))).alias("last_ts"),
            F.count_if(is_fraud()).alias("n_fraud"),
        )
    )


def find_fraud_streaks(verdicts: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of consecutive FRAUD verdicts per card. A streak is open until a non-FRAUD verdict ends it."""
    # Gaps and islands: the count of earlier non-FRAUD verdicts groups each streak with the verdict that ends it.
    return (
        verdicts.groupBy("card_id", F.col("unrefused_before").alias("run"))
        .agg(
            F.min("seq").alias("first_seq"),
            F.max(F.when(is_fraud(), F.col("seq"))).alias("last_seq"),
            F.count_if(is_fraud()).alias("n_txns"),
            sum_if(is_fraud(), "amount").alias("total_amount"),
            F.count_distinct(F.when(is_fraud(), F.col("postcode"))).alias(
                "n_postcodes"
            ),
            F.bool_and(is_fraud()).alias("is_open"),
        )
        .filter(F.col("n_txns") >= min_length)
        .drop("run")
    )


def summarize_lockouts(verdicts: DataFrame) -> DataFrame:
    """Summarize, per new card, payments approved unchecked and those later declined because its score stayed 0."""
    is_unchecked = F.col("reason") == "new_card"
    is_locked_out = F.col("reason") == "low_score"
    return (
        verdicts.filter(is_unchecked | is_locked_out)
        .groupBy("card_id")
        .agg(
            F.min(F.when(is_unchecked, F.col("seq"))).alias("first_seq"),
            F.count_if(is_unchecked).alias("n_unchecked"),
            sum_if(is_unchecked, "amount").alias("unchecked_amount"),
            F.count_if(is_locked_out).alias("n_locked_out"),
            sum_if(is_locked_out, "amount").alias("locked_amount"),
        )
        .filter(F.col("n_unchecked") > 0)
    )


def summarize_speed_violations(verdicts: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Aggregate payments declined by the speed rule by origin and destination state."""
    origins = postcodes.select(
        F.col("postcode").alias("last_postcode"),
        F.col("state_name").alias("from_state"),
    )
    destinations = postcodes.select("postcode", F.col("state_name").alias("to_state"))
    violations = verdicts.filter(F.col("reason") == "too_fast")
    routes = violations.join(origins, "last_postcode").join(destinations, "postcode")
    return routes.groupBy("from_state", "to_state").agg(
        F.count("*").alias("n_txns"),
        F.count_distinct("card_id").alias("n_cards"),
        F.sum("amount").alias("total_amount"),
        F.avg("distance_km").alias("mean_km"),
    )


def find_key_collisions(verdicts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find ledger keys where a verdict overwrites another verdict or an existing entry."""
    per_card = (
        with_ledger_key(filter_genuine_or_fraud(verdicts))
        .groupBy("ledger_key", "card_id")
        .agg(
            F.count("*").alias("n_writes"),
            F.max(F.when(is_fraud(), F.col("seq"))).alias("fraud_seq"),
            F.max(F.when(is_genuine(), F.col("seq"))).alias("genuine_seq"),
        )
    )
    per_key = per_card.groupBy("ledger_key").agg(
        F.sum("n_writes").alias("n_writes"),
        F.count("*").alias("n_cards"),
        F.max("fraud_seq").alias("fraud_seq"),
        F.max("genuine_seq").alias("genuine_seq"),
    )
    stored = ledger.select(
        "ledger_key",
        F.col("status").alias("stored_status"),
        F.lit(True).alias("is_stored"),
    )
    winning_seq = F.greatest("fraud_seq", "genuine_seq")
    final_status = F.when(winning_seq == F.col("fraud_seq"), FRAUD).otherwise(GENUINE)
    status_lost = (F.isnotnull("fraud_seq") & F.isnotnull("genuine_seq")) | (
        F.col("stored_status") != final_status
    )
    return (
        per_key.join(stored, "ledger_key", "left")
        .filter((F.col("n_writes") > 1) | F.col("is_stored"))
        .select(
            "ledger_key",
            F.isnotnull("is_stored").alias("in_ledger"),
            "n_writes",
            "n_cards",
            winning_seq.alias("winning_seq"),
            final_status.alias("final_status"),
            status_lost.eqNullSafe(True).alias("status_lost"),
        )
    )


def compute_rule_accuracy(verdicts: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Compute each reason's chargeback hit rate (precision) and share of all chargebacks (recall)."""
    totals = (
        with_charged_back(verdicts, chargebacks)
        .groupBy("reason", "status")
        .agg(
            F.count("*").alias("n_txns"),
            F.count_if("charged_back").alias("n_charged_back"),
            sum_if(F.col("charged_back"), "amount").alias("charged_back_amount"),
        )
    )
    hits = F.col("n_charged_back")
    # There are at most eight reasons, so it is safe to collect them into one row with the grand total.
    report = totals.agg(
        F.collect_list(F.struct("*")).alias("reasons"), F.sum(hits).alias("all_hits")
    )
    rates = {
        "hit_rate": hits / F.col("n_txns"),
        "chargeback_share": F.try_divide(hits, "all_hits"),
    }
    return (
        report.select(F.inline("reasons"), "all_hits")
        .withColumns(rates)
        .drop("all_hits")
    )


def find_changed_verdicts(
    left_verdicts: DataFrame, right_verdicts: DataFrame, prefixes: tuple[str, str]
) -> DataFrame:
    """Find payments whose reason differs between two scoring runs, naming each run's columns with its prefix."""
    left, right = (
        verdicts.select("seq", "card_id", "status", "reason").toDF(
            "seq", "card_id", f"{prefix}_status", f"{prefix}_reason"
        )
        for verdicts, prefix in zip((left_verdicts, right_verdicts), prefixes)
    )
    return left.join(right.drop("card_id"), "seq").filter(
        F.col(f"{prefixes[0]}_reason") != F.col(f"{prefixes[1]}_reason")
    )


def compare_deduplicated_verdicts(
    verdicts: DataFrame,
    baseline_verdicts: DataFrame,
    ledger: DataFrame,
    baseline_ledger: DataFrame,
) -> DataFrame:
    """Compare each verdict and its final ledger entry after deduplication with a baseline run that keeps resends."""
    deduplicated_entries, baseline_entries = (
        table.select("ledger_key", F.struct(*table.columns).alias(name))
        for table, name in ((ledger, "entry"), (baseline_ledger, "plain_entry"))
    )
    entries = deduplicated_entries.join(baseline_entries, "ledger_key", "full").select(
        "ledger_key",
        F.col("entry.status").alias("ledger_status"),
        F.col("plain_entry.status").alias("plain_ledger_status"),
        (~F.col("entry").eqNullSafe(F.col("plain_entry"))).alias("entry_changed"),
    )
    verdict_cols = ["seq", "card_id", "first_seq", "status", "reason"]
    return (
        salted_lookup_join(
            with_ledger_key(verdicts).select(*verdict_cols, "ledger_key"),
            entries,
            "ledger_key",
        )
        .join(
            baseline_verdicts.selectExpr(
                "seq", "status AS plain_status", "reason AS plain_reason"
            ),
            "seq",
        )
        .select(
            *verdict_cols,
            "plain_status",
            "plain_reason",
            "ledger_status",
            "plain_ledger_status",
            "entry_changed",
        )
        .fillna({"entry_changed": False})
    )


def sample_per_reason(verdicts: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Take a stratified sample of up to ``size`` verdicts per reason, each weighted by the rows it represents.

    Rows with the smallest hashes of ``seq`` are selected, so the sample is independent of row order and partitioning.
    """
    hash_order = [F.xxhash64("seq", F.lit(seed)), F.col("seq")]
    sampled = top_n_per_key(verdicts, ["reason"], hash_order, size, "draw")
    weights = verdicts.groupBy("reason").agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("sample_weight")
    )
    return sampled.join(weights, "reason").select(
        "seq", "card_id", "amount", "status", "reason", "sample_weight"
    )
