"""Parse raw JSON messages into typed payments. Every step supports both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.json_text import parse_json_fields
from tillwatch.functions.text import parse_integer
from tillwatch.functions.times import parse_event_time
from tillwatch.operators.payments import any_null
from tillwatch.operators.projection import compute_once
from tillwatch.schemas import PAYMENT_FIELDS, TEXT

NUMBER_FIELDS = {
    name: data_type for name, data_type in PAYMENT_FIELDS.items() if data_type != TEXT
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``fields``: the six payment fields in ``payload`` as strings, or null if it is not a single JSON object."""
    return compute_once(
        messages, fields=parse_json_fields(F.col("payload"), list(PAYMENT_FIELDS))
    )


def parse_transactions(decoded: DataFrame) -> DataFrame:
    """Parse ``fields`` into typed columns, ``event_ts`` and a ``reject_reason`` that is null for valid messages.

    Numbers may be quoted or unquoted, and may have leading zeros. The reason is the first failed check among
    bad_json, missing_field, bad_number and bad_date. Malformed messages never raise an error.
    """
    fields = F.col("fields")
    parsed = compute_once(
        decoded,
        **{
            name: parse_integer(fields[name], data_type)
            for name, data_type in NUMBER_FIELDS.items()
        },
        transaction_dt=fields["transaction_dt"],
        event_ts=parse_event_time(fields["transaction_dt"]),
    )
    reject_reason = (
        F.when(fields.isNull(), "bad_json")
        .when(any_null(*(fields[name] for name in PAYMENT_FIELDS)), "missing_field")
        .when(any_null(*NUMBER_FIELDS), "bad_number")
        .when(F.isnull("event_ts"), "bad_date")
    )
    return parsed.withColumn("reject_reason", reject_reason).drop("fields")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate every message.

    Split the result with :func:`select_valid_payments` and :func:`select_rejected_messages`.
    """
    return parse_transactions(decode_messages(messages))


def select_valid_payments(validated: DataFrame) -> DataFrame:
    """Return the typed payments from messages that passed validation."""
    return validated.filter(F.isnull("reject_reason")).drop("reject_reason", "payload")


def select_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their original payload and reject reason."""
    return validated.filter(F.isnotnull("reject_reason")).select(
        "seq", F.col("reject_reason").alias("reason"), "payload"
    )


def decode_payments(messages: DataFrame) -> DataFrame:
    """Decode raw messages into typed payments, discarding rejected messages."""
    return select_valid_payments(validate_messages(messages))
