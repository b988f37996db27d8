"""A card issuer's input tables, stored as ``<name>.parquet`` files or directories under a common root."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.operators.cards import parse_profiles
from tillwatch.operators.decode import decode_payments
from tillwatch.operators.payments import filter_valid_payments
from tillwatch.operators.sizing import repartition_if_small
from tillwatch.sources.feeds import read_unordered_stream
from tillwatch.sources.postcodes import read_postcodes

TABLE_SCHEMAS = {
    "card_txns": schemas.BACKLOG_SCHEMA,
    "pos_messages": schemas.MESSAGES_SCHEMA,
    "topic_records": schemas.TOPIC_LOG_SCHEMA,
    "card_lookup": schemas.CARDS_SCHEMA,
    "lookup_puts": schemas.PUTS_SCHEMA,
    "txn_ledger": schemas.LEDGER_SCHEMA,
    "chargebacks": schemas.CHARGEBACKS_SCHEMA,
    "postcode_lines": schemas.POSTCODE_LINES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables under ``folder`` with explicit schemas. Timezone-naive timestamps are treated as UTC."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as an unordered stream."""
        return read_unordered_stream(
            self.spark, self.path(table_name), TABLE_SCHEMAS[table_name]
        )

    def payment_stream(self) -> DataFrame:
        """Return an unordered stream of payments decoded from the raw messages."""
        return decode_payments(
            repartition_if_small(self.stream("pos_messages"), sized_like=self.messages)
        )

    @cached_property
    def backlog(self) -> DataFrame:
        """Typed payments pending screening, including invalid rows."""
        return self.read("card_txns")

    @cached_property
    def payments(self) -> DataFrame:
        """The valid rows of the backlog, with their event time."""
        return filter_valid_payments(self.backlog)

    @cached_property
    def messages(self) -> DataFrame:
        """Raw messages from the point-of-sale feed."""
        return self.read("pos_messages")

    @cached_property
    def cards(self) -> DataFrame:
        """The raw card table, with cell values stored as strings."""
        return self.read("card_lookup")

    @cached_property
    def profiles(self) -> DataFrame:
        """The card table parsed into typed profiles."""
        return parse_profiles(self.cards)

    @cached_property
    def puts(self) -> DataFrame:
        """The change log of cell-level writes to the card table from upstream systems."""
        return self.read("lookup_puts")

    @cached_property
    def ledger(self) -> DataFrame:
        """Previously screened payments."""
        return self.read("txn_ledger")

    @cached_property
    def chargebacks(self) -> DataFrame:
        """Cardholder fraud reports for backlog payments."""
        return self.read("chargebacks")

    @cached_property
    def postcode_lines(self) -> DataFrame:
        """The numbered lines of the postcode file."""
        return self.read("postcode_lines")

    @cached_property
    def postcodes(self) -> DataFrame:
        """The postcode lookup table, ready to join."""
        return read_postcodes(self.spark, self.path("postcode_lines"))
