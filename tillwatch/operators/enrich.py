"""Enrich payments with card profiles, locations and travel metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.geo import km_between
from tillwatch.operators.skew import salted_lookup_join

UNKNOWN_REGION = "(unknown)"


def join_profiles(payments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the card's profile and ``has_profile``, keeping payments with an unknown or null card ID.

    The profile table grows with the number of cards, so it has no broadcast hint.
    """
    joined = salted_lookup_join(
        payments, profiles.withColumn("has_profile", F.lit(True)), "card_id"
    )
    return joined.withColumn("has_profile", F.isnotnull("has_profile"))


def geocode(rows: DataFrame, postcodes: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``lat`` and ``lon`` for each ``postcode``, or null if unknown. ``prefix`` applies to all three columns."""
    coordinates = postcodes.select(
        *(F.col(name).alias(prefix + name) for name in ("postcode", "lat", "lon"))
    )
    return rows.join(coordinates, prefix + "postcode", "left")


def geocode_pairs(rows: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add coordinates for both the card's last postcode and the payment's postcode."""
    return geocode(geocode(rows, postcodes, "last_"), postcodes)


def join_known_states(rows: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Add ``state_name``, dropping rows with an unknown postcode."""
    return rows.join(postcodes.select("postcode", "state_name"), "postcode")


def with_region(rows: DataFrame, postcodes: DataFrame, *region_cols: str) -> DataFrame:
    """Add the string columns ``region_cols`` from the postcode lookup, filling missing values with "(unknown)"."""
    return rows.join(
        postcodes.select("postcode", *region_cols), "postcode", "left"
    ).fillna(UNKNOWN_REGION, list(region_cols))


def with_distance(rows: DataFrame) -> DataFrame:
    """Add ``distance_km`` between the previous and current locations; null if either is unknown."""
    return rows.withColumn("distance_km", km_between("last_"))


def with_elapsed(rows: DataFrame) -> DataFrame:
    """Add ``elapsed_s`` between ``last_ts`` and ``event_ts``, as an absolute value to handle late-arriving payments."""
    return rows.withColumn(
        "elapsed_s", F.abs(F.unix_seconds("event_ts") - F.unix_seconds("last_ts"))
    )


def with_speed(rows: DataFrame) -> DataFrame:
    """Add ``speed_km_s``; null if the distance is unknown or the elapsed time is zero."""
    return rows.withColumn("speed_km_s", F.try_divide("distance_km", "elapsed_s"))


def enrich_from_snapshot(
    payments: DataFrame, profiles: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Add all columns required by the rules, using a static profile snapshot that payments do not update."""
    return with_elapsed(
        with_distance(geocode_pairs(join_profiles(payments, profiles), postcodes))
    )
