"""Data quality checks for input issues that cause incorrect verdicts or undetected fraud."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.geo import km_between
from tillwatch.functions.json_text import infer_json_field_types
from tillwatch.functions.times import DAY_S, seconds_between, utc_date
from tillwatch.operators.enrich import geocode
from tillwatch.operators.keyed import top_n_per_key
from tillwatch.operators.ledger import get_latest_genuine_entries
from tillwatch.operators.projection import compute_once
from tillwatch.operators.rules import filter_genuine, is_genuine, rule_new_card
from tillwatch.operators.skew import salted_lookup_join
from tillwatch.schemas import PAYMENT_FIELDS


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Count messages by arrival date, top-level key and JSON type. Duplicate keys use their last value."""
    parsed = compute_once(messages, fields=infer_json_field_types(F.col("payload")))
    with_names = compute_once(parsed, names=F.reverse(F.col("fields.field_name")))

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return F.array_position("names", field["field_name"]) == F.size("names") - index

    has_duplicates = F.size(F.array_distinct("names")) < F.size("names")
    distinct_fields = F.when(
        has_duplicates, F.filter("fields", is_last_occurrence)
    ).otherwise(F.col("fields"))
    return (
        with_names.select(
            "seq",
            utc_date("arrived_at").alias("arrival_date"),
            F.inline(distinct_fields),
        )
        .groupBy("arrival_date", "field_name", "json_type")
        .agg(F.count("*").alias("n_messages"), F.min("seq").alias("first_seq"))
        .withColumn("is_expected", F.col("field_name").isin(*PAYMENT_FIELDS))
    )


def find_cards_without_profile(backlog: DataFrame, cards: DataFrame) -> DataFrame:
    """Summarise payments, including invalid rows, for each card missing from the card table."""
    payments = backlog.filter(F.isnotnull("card_id"))
    return (
        salted_lookup_join(payments, cards.select("card_id"), "card_id", "left_anti")
        .groupBy("card_id")
        .agg(
            F.count("*").alias("n_txns"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("total_amount"),
            F.count_distinct("pos_id").alias("n_terminals"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def find_unmatched_postcodes(
    backlog: DataFrame, profiles: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Find postcodes in payments and profiles that have no coordinates, ignoring the placeholder 0 on new cards."""
    from_payments = backlog.select(
        "postcode", "pos_id", F.lit(True).alias("is_payment")
    )
    from_profiles = profiles.filter(~rule_new_card()).select(
        F.col("last_postcode").alias("postcode")
    )
    combined = from_payments.unionByName(
        from_profiles.withColumn("is_payment", F.lit(False)), allowMissingColumns=True
    )
    return (
        combined.filter(F.isnotnull("postcode"))
        .join(postcodes, "postcode", "left_anti")
        .groupBy("postcode")
        .agg(
            F.count_if("is_payment").alias("n_txns"),
            F.count_distinct("pos_id").alias("n_terminals"),
            F.count_if(~F.col("is_payment")).alias("n_profiles"),
        )
    )


def find_state_discrepancies(profiles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find cards whose stored last postcode or timestamp differs from their latest genuine ledger entry."""
    latest_entries = get_latest_genuine_entries(ledger).select(
        "card_id",
        F.col("postcode").alias("ledger_postcode"),
        F.col("event_ts").alias("ledger_ts"),
    )
    stored_ts = F.col("last_ts")
    ledger_ts = F.col("ledger_ts")
    finding = (
        F.when(F.isnull("has_profile"), "no_profile")
        .when(ledger_ts.isNull(), F.when(stored_ts.isNotNull(), "no_history"))
        .when(stored_ts.isNull() | (stored_ts < ledger_ts), "profile_behind")
        .when(stored_ts > ledger_ts, "profile_ahead")
        .when(
            ~F.col("last_postcode").eqNullSafe(F.col("ledger_postcode")),
            "postcode_differs",
        )
    )
    return (
        profiles.withColumn("has_profile", F.lit(True))
        .join(latest_entries, "card_id", "full")
        .select(
            "card_id",
            finding.alias("finding"),
            "last_postcode",
            "last_ts",
            "ledger_postcode",
            "ledger_ts",
        )
        .filter(F.isnotnull("finding"))
    )


def find_location_conflicts(backlog: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Find terminals that report multiple postcodes, with the maximum distance from their most frequent one."""
    payments = backlog.filter(F.isnotnull("pos_id") & F.isnotnull("postcode"))
    postcode_counts = payments.groupBy("pos_id", "postcode").agg(
        F.count("*").alias("n_reports")
    )
    terminals = postcode_counts.groupBy("pos_id").agg(
        F.count("*").alias("n_postcodes"),
        F.sum("n_reports").alias("n_txns"),
        F.min_by("postcode", F.struct(-F.col("n_reports"), "postcode")).alias(
            "usual_postcode"
        ),
        (F.sum("n_reports") - F.max("n_reports")).alias("n_elsewhere"),
    )
    pairs = salted_lookup_join(
        postcode_counts,
        terminals.filter(F.col("n_postcodes") > 1),
        "pos_id",
        "inner",
        row_id="postcode",
    )
    conflicts = pairs.filter(F.col("postcode") != F.col("usual_postcode"))
    geocoded = geocode(geocode(conflicts, postcodes), postcodes, "usual_")
    return geocoded.groupBy(*terminals.columns).agg(
        F.max(km_between("usual_")).alias("max_km")
    )


def detect_clock_skew(
    verdicts: DataFrame, max_ahead_s: int = 300, max_delay_s: int = 365 * DAY_S
) -> DataFrame:
    """Find terminals whose event times are ahead of ``arrived_at``, or far enough behind to indicate a clock reset.

    An incorrect timestamp can make any travel speed look plausible. If the payment passes, that timestamp is
    also stored as the card's last event time (``n_stored``), defeating the speed rule for its next payment too.
    """
    delay_s = seconds_between("event_ts", "arrived_at")
    is_ahead = delay_s < -max_ahead_s
    is_reset = delay_s > max_delay_s
    terminals = verdicts.groupBy("pos_id").agg(
        F.count("*").alias("n_txns"),
        F.count_if(is_ahead).alias("n_ahead"),
        F.count_if(is_reset).alias("n_reset"),
        F.count_if((is_ahead | is_reset) & is_genuine()).alias("n_stored"),
        F.max(F.when(is_ahead | is_reset, F.abs(delay_s))).alias("max_error_s"),
    )
    return terminals.filter(F.isnotnull("max_error_s"))


def find_member_mismatches(backlog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find payments whose ``member_id`` differs from the most frequent one in the card's genuine ledger entries."""
    genuine_entries = filter_genuine(ledger).filter(F.isnotnull("card_id"))
    member_counts = (
        genuine_entries.groupBy("card_id", "member_id")
        .count()
        .toDF("card_id", "holder_id", "holder_entries")
    )
    cardholders = top_n_per_key(
        member_counts,
        ["card_id"],
        [F.desc("holder_entries"), F.asc("holder_id")],
        1,
        "rank",
    )
    payments = backlog.filter(F.isnotnull("card_id") & F.isnotnull("member_id"))
    return (
        salted_lookup_join(payments, cardholders, "card_id", "inner")
        .filter(F.col("member_id") != F.col("holder_id"))
        .select("seq", "card_id", "member_id", "holder_id", "holder_entries")
    )
