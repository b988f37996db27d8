"""Ingestion jobs that parse raw inputs into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics.quality import profile_json_fields
from tillwatch.operators.cards import get_latest_cells, profile_kind
from tillwatch.operators.decode import (
    validate_messages,
    decode_payments,
    select_rejected_messages,
)
from tillwatch.operators.ledger import with_ledger_key
from tillwatch.operators.payments import filter_invalid_payments
from tillwatch.operators.sizing import repartition_if_small
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.postcodes import get_invalid_postcode_lines, get_known_postcodes
from tillwatch.storage.files import write_folder, write_folders
from tillwatch.storage.scratch import resolve_output_path


def load_postcodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the postcode file as one typed place per postcode, the last good line winning.

    Lines that name no place go to ``bad_lines`` with their number.
    """
    lines = Dataset(spark, data_dir).postcode_lines
    write_folder(
        get_invalid_postcode_lines(lines),
        f"{resolve_output_path(spark, out_dir)}/bad_lines",
    )
    return get_known_postcodes(lines)


def load_card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the card table into typed profiles, and label each as new, damaged or complete."""
    return Dataset(spark, data_dir).profiles.withColumn("profile_kind", profile_kind())


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw JSON messages into typed payments without deduplicating resent messages."""
    return decode_payments(
        repartition_if_small(Dataset(spark, data_dir).messages)
    ).drop("arrived_at")


def quarantine_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write messages without a valid payment to ``quarantine``, with the raw payload and rejection reason."""
    validated = validate_messages(
        repartition_if_small(Dataset(spark, data_dir).messages)
    )
    return write_folder(
        select_rejected_messages(validated),
        f"{resolve_output_path(spark, out_dir)}/quarantine",
    )


def validate_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the backlog into ``valid`` rows, with event time and ledger key, and ``rejected`` rows."""
    data = Dataset(spark, data_dir)
    valid, rejected = write_folders(
        resolve_output_path(spark, out_dir),
        valid=with_ledger_key(data.payments),
        rejected=filter_invalid_payments(data.backlog),
    )
    combined = valid.unionByName(rejected, allowMissingColumns=True)
    return combined.select("seq", "reject_reason", "event_ts", "ledger_key")


def latest_lookup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log of cell writes to the latest write per cell, including deletes."""
    return get_latest_cells(Dataset(spark, data_dir).puts)


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON keys and value types in each day's messages to detect schema drift."""
    return profile_json_fields(repartition_if_small(Dataset(spark, data_dir).messages))
