"""Validation and derived columns for typed payments."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import parse_event_time
from tillwatch.operators.bloom import bloom_prefilter
from tillwatch.operators.projection import compute_once
from tillwatch.schemas import PAYMENT_FIELDS


def any_null(*columns: Column | str) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_ts`` by parsing ``transaction_dt`` as UTC. Invalid dates become null."""
    return compute_once(df, event_ts=parse_event_time(F.col("transaction_dt")))


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Return the rows that have a valid date, with ``event_ts`` added."""
    return with_event_time(df).filter(F.isnotnull("event_ts"))


def validate_payments(backlog: DataFrame) -> DataFrame:
    """Add ``event_ts`` and ``reject_reason`` (missing_field, bad_date, or null for a valid row)."""
    reason = F.when(any_null(*PAYMENT_FIELDS), "missing_field").when(
        F.isnull("event_ts"), "bad_date"
    )
    return with_event_time(backlog).withColumn("reject_reason", reason)


def filter_valid_payments(backlog: DataFrame) -> DataFrame:
    """Return the rows that have all six payment fields and a valid date, with ``event_ts`` added."""
    return filter_valid_dates(backlog.filter(~any_null(*PAYMENT_FIELDS)))


def filter_invalid_payments(backlog: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with only ``reject_reason`` added."""
    return (
        validate_payments(backlog).filter(F.isnotnull("reject_reason")).drop("event_ts")
    )


def with_charged_back(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Add a ``charged_back`` flag that is true for payments with at least one chargeback."""
    disputed = (
        chargebacks.select(F.col("txn_seq").alias("seq"))
        .distinct()
        .withColumn("charged_back", F.lit(True))
    )
    return payments.join(disputed, "seq", "left").withColumn(
        "charged_back", F.isnotnull("charged_back")
    )


def filter_charged_back(payments: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Return the payments with at least one chargeback."""
    disputed = chargebacks.select(F.col("txn_seq").alias("seq"))
    return bloom_prefilter(payments, disputed, ["seq"]).join(
        disputed.distinct(), "seq", "left_semi"
    )
