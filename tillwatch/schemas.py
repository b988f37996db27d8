"""Explicit schemas for input and stored tables, and verdict status constants."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

GENUINE = "GENUINE"
FRAUD = "FRAUD"
UNSCORED = "UNSCORED"
REJECTED = "REJECTED"
DROPPED = "DROPPED"

MAX_AMOUNT = 2**31 - 1

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The six fields that a terminal sends with every payment.
PAYMENT_FIELDS = {
    "card_id": LONG,
    "member_id": LONG,
    "amount": INT,
    "pos_id": LONG,
    "postcode": INT,
    "transaction_dt": TEXT,
}

# Messages are scored in ``seq`` order. For sources with multiple lanes, such as Kafka partitions, they are
# scored in arrival-time order, with lane and then ``seq`` as tie-breakers.
SEQ_ORDER = ("seq",)
TIME_ORDER = ("arrived_at", "lane", "seq")

BACKLOG_SCHEMA = build_schema(seq=LONG, arrived_at=TIME, **PAYMENT_FIELDS)
MESSAGES_SCHEMA = build_schema(seq=LONG, arrived_at=TIME, payload=TEXT)
TOPIC_LOG_SCHEMA = build_schema(
    topic=TEXT, partition_no=INT, msg_offset=LONG, msg_ts=TIME, msg_value=BinaryType()
)
CARDS_SCHEMA = build_schema(
    card_id=LONG, score=TEXT, ucl=TEXT, postcode=TEXT, transaction_dt=TEXT
)
PUTS_SCHEMA = build_schema(
    put_id=LONG,
    card_id=LONG,
    col_family=TEXT,
    qualifier=TEXT,
    cell_value=TEXT,
    written_at=TIME,
)
CHARGEBACKS_SCHEMA = build_schema(
    report_id=LONG, txn_seq=LONG, reported_at=TIME, narrative=TEXT
)
POSTCODE_LINES_SCHEMA = build_schema(line_no=LONG, line_text=TEXT)
QUARANTINE_SCHEMA = build_schema(seq=LONG, reason=TEXT, payload=TEXT)
LEDGER_SCHEMA = build_schema(
    ledger_key=TEXT,
    member_id=LONG,
    transaction_dt=TEXT,
    amount=INT,
    card_id=LONG,
    pos_id=LONG,
    postcode=INT,
    status=TEXT,
)

# A stored verdict contains the payment, the card profile at scoring time and the outcome.
VERDICTS_SCHEMA = build_schema(
    seq=LONG,
    arrived_at=TIME,
    lane=INT,
    **PAYMENT_FIELDS,
    event_ts=TIME,
    score=INT,
    ucl=INT,
    last_postcode=INT,
    last_ts=TIME,
    distance_km=DOUBLE,
    elapsed_s=LONG,
    status=TEXT,
    reason=TEXT,
)
