"""Parse the card table's string cells, and merge verdicts and external writes into the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import parse_integer
from tillwatch.functions.times import parse_event_time
from tillwatch.operators.keyed import latest_per_key
from tillwatch.operators.ordered import last_before, with_running_aggregates
from tillwatch.operators.rules import filter_genuine, rule_bad_profile, rule_new_card
from tillwatch.schemas import SEQ_ORDER

# Maps each card table column to the (column family, qualifier) that external systems write to.
PROFILE_CELLS = {
    "score": ("cf1", "score"),
    "ucl": ("cf1", "ucl"),
    "postcode": ("cf2", "postcode"),
    "transaction_dt": ("cf2", "transactiondt"),
}
PUT_ORDER = ("written_at", "put_id")


def parse_profiles(cards: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse cards into typed profiles, plus ``passthrough_cols``. A malformed cell becomes null and affects no other."""
    return cards.select(
        "card_id",
        parse_integer(F.col("score")).alias("score"),
        parse_integer(F.col("ucl")).alias("ucl"),
        parse_integer(F.col("postcode")).alias("last_postcode"),
        parse_event_time(F.col("transaction_dt")).alias("last_ts"),
        *passthrough_cols,
    )


def profile_kind() -> Column:
    """Classify a parsed profile as new, damaged or complete."""
    return (
        F.when(rule_new_card(), "new")
        .when(rule_bad_profile(), "damaged")
        .otherwise("complete")
    )


def upsert_card_state(
    cards: DataFrame,
    verdicts: DataFrame,
    changed_only: bool = False,
    order: Sequence[str] = SEQ_ORDER,
) -> DataFrame:
    """Update each card's postcode and date from its latest GENUINE verdict by ``order``.

    Scores and limits are left unchanged, and no cards are inserted. ``changed_only`` excludes cards
    without a GENUINE verdict.
    """
    updates = filter_genuine(verdicts).select(
        "card_id",
        *order,
        F.col("postcode").alias("new_postcode"),
        F.col("transaction_dt").alias("new_date"),
    )
    latest_updates = latest_per_key(updates, ["card_id"], order)
    return cards.join(
        latest_updates, "card_id", "inner" if changed_only else "left"
    ).select(
        "card_id",
        "score",
        "ucl",
        F.coalesce(F.col("new_postcode").cast("string"), "postcode").alias("postcode"),
        F.coalesce("new_date", "transaction_dt").alias("transaction_dt"),
    )


def get_latest_cells(puts: DataFrame) -> DataFrame:
    """Return the latest put, including deletions, and the version count for each cell in the log."""
    cell_key = ["card_id", "col_family", "qualifier"]
    versions = puts.dropDuplicates(["put_id"]).groupBy(*cell_key)
    latest = versions.agg(
        F.max(F.struct(*PUT_ORDER, "cell_value")).alias("put"),
        F.count("*").alias("n_versions"),
    )
    return latest.select(
        *cell_key, "put.put_id", "put.written_at", "put.cell_value", "n_versions"
    )


def profile_writes(puts: DataFrame) -> DataFrame:
    """Select puts that exactly match a profile cell, and add the target card table column name as ``cell``."""
    cell_name = F.coalesce(
        *(
            F.when(
                (F.col("col_family") == family) & (F.col("qualifier") == qualifier),
                name,
            )
            for name, (family, qualifier) in PROFILE_CELLS.items()
        )
    )
    return (
        puts.withColumn("cell", cell_name)
        .filter(F.isnotnull("cell"))
        .drop("col_family", "qualifier")
    )


def parse_profile_writes(writes: DataFrame) -> DataFrame:
    """Replace ``cell_value`` with a parsed ``cell_number``, plus ``postcode`` or ``event_ts`` where applicable."""
    raw_value = F.col("cell_value")
    return writes.withColumns(
        {
            "cell_number": parse_integer(raw_value),
            "postcode": F.when(F.col("cell") == "postcode", parse_integer(raw_value)),
            "event_ts": F.when(
                F.col("cell") == "transaction_dt", parse_event_time(raw_value)
            ),
        }
    ).drop("cell_value")


def verdicts_to_profile_writes(verdicts: DataFrame, order: Sequence[str]) -> DataFrame:
    """Unpivot each GENUINE verdict into two profile writes: ``postcode`` and ``transaction_dt``."""
    genuine_verdicts = filter_genuine(verdicts).withColumn(
        "postcode", F.col("postcode").cast("string")
    )
    return genuine_verdicts.unpivot(
        ["card_id", *order], ["postcode", "transaction_dt"], "cell", "cell_value"
    )


def merge_writes(
    cards: DataFrame, writes: DataFrame, order: Sequence[str] = PUT_ORDER
) -> DataFrame:
    """Upsert profile writes into the card table, using last-write-wins per cell by ``order``.

    Values are applied verbatim, including nulls. A write to an unknown card inserts it with its other
    cells null. No cards are deleted.
    """
    write = F.struct(*order, "cell_value")
    latest = writes.groupBy("card_id").agg(
        *(
            F.max(F.when(F.col("cell") == name, write)).alias(f"new_{name}")
            for name in PROFILE_CELLS
        )
    )
    merged_cols = [
        F.when(F.isnull(f"new_{name}"), F.col(name))
        .otherwise(F.col(f"new_{name}.cell_value"))
        .alias(name)
        for name in PROFILE_CELLS
    ]
    return cards.join(latest, "card_id", "full").select("card_id", *merged_cols)


def join_ratings_as_of_arrival(
    payments: DataFrame, cards: DataFrame, puts: DataFrame
) -> DataFrame:
    """Return the score and limit as of each payment's arrival, with the IDs of the puts that set them.

    Stored cells, puts and payments are unioned into one timeline per card, which avoids joining every payment
    to every put. Stored cells sort first, and puts sort before payments with the same timestamp.
    """
    rating_cols = ["score", "ucl"]
    stored_ratings = cards.unpivot("card_id", rating_cols, "cell", "cell_value")
    rating_writes = (
        profile_writes(puts)
        .filter(F.col("cell").isin(rating_cols))
        .dropDuplicates(["put_id"])
    )
    versions = rating_writes.unionByName(
        stored_ratings, allowMissingColumns=True
    ).select(
        "card_id",
        F.col("written_at").alias("at"),
        F.lit(False).alias("is_payment"),
        F.col("put_id").alias("seq"),
        "cell",
        F.struct(parse_integer(F.col("cell_value")).alias("value"), "put_id").alias(
            "version"
        ),
    )
    arrivals = payments.select(
        "card_id",
        F.col("arrived_at").alias("at"),
        F.lit(True).alias("is_payment"),
        "seq",
    )
    timeline = with_running_aggregates(
        versions.unionByName(
            arrivals.filter(F.isnotnull("card_id")), allowMissingColumns=True
        ),
        "card_id",
        ["at", "is_payment", "seq"],
        **{
            name: last_before(F.when(F.col("cell") == name, F.col("version")))
            for name in rating_cols
        },
    )
    rated_payments = timeline.filter("is_payment").select(
        "seq",
        "card_id",
        *(F.col(f"{name}.value").alias(name) for name in rating_cols),
        *(F.col(f"{name}.put_id").alias(f"{name}_put_id") for name in rating_cols),
    )
    return rated_payments.unionByName(
        payments.filter(F.isnull("card_id")).select("seq", "card_id"),
        allowMissingColumns=True,
    )
