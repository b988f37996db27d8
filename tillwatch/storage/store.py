"""Persistent state for one screening deployment."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.operators.cards import upsert_card_state
from tillwatch.operators.keyed import latest_per_key
from tillwatch.operators.ledger import verdicts_to_ledger_entries
from tillwatch.schemas import SEQ_ORDER
from tillwatch.storage.files import Location, run_concurrently
from tillwatch.storage.lease import Lease
from tillwatch.storage.scratch import resolve_output_path
from tillwatch.storage.tables import LABEL_PATTERN, KeyedTable, Table


class Store:
    """The state tables under one root directory. Readers need no lease; writers must acquire the :meth:`lease` first.

    Attributes:
        cards: the card table, which is the only state that screening uses.
        ledger: the latest GENUINE or FRAUD verdict for each ledger key.
        defrauded: the cards with a history of fraud, maintained while that rule is enabled.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.cards = KeyedTable(
            spark, f"{path}/cards", schemas.CARDS_SCHEMA, ["card_id"]
        )
        self.ledger = KeyedTable(
            spark, f"{path}/ledger", schemas.LEDGER_SCHEMA, ["ledger_key"]
        )
        self.defrauded = KeyedTable(
            spark,
            f"{path}/defrauded",
            schemas.build_schema(card_id=schemas.LONG),
            ["card_id"],
        )
        self.tables = [self.cards, self.ledger, self.defrauded]

    def lease(self) -> Lease:
        """Acquire the exclusive write lease and reload the tables, or raise ``StoreInUseError``."""
        lease = Lease(Location(self.spark, f"{self.path}/_writers"))
        for table in self.tables:
            table.reload()
        return lease

    def initialise(self, cards: DataFrame, ledger: DataFrame | None = None) -> "Store":
        """Load the initial snapshots, skipping tables that are already loaded. Existing upserts take precedence."""
        initial_loads = [(self.cards, cards), (self.ledger, ledger)]
        run_concurrently(
            self.spark,
            *(partial(table.load, df) for table, df in initial_loads if df is not None),
        )
        return self

    def journal(self, name: str) -> "Journal":
        """Return the journal of a consumer or backlog job."""
        if not LABEL_PATTERN.fullmatch(name):
            raise ValueError(
                f"a consumer name may hold only letters, digits, '_', '.' and '-', got {name!r}"
            )
        return Journal(self.spark, f"{self.path}/journals/{name}")

    def journals(self) -> list["Journal"]:
        return [
            self.journal(name)
            for name in Location(self.spark, f"{self.path}/journals").names()
        ]

    def apply(
        self,
        verdicts: DataFrame,
        label: str,
        changed_cards: DataFrame | None = None,
        order: Sequence[str] = SEQ_ORDER,
    ) -> None:
        """Upsert stored verdicts into the card table and the ledger, skipping a table that has already committed ``label``.

        ``changed_cards`` overrides the default card update, which is the latest GENUINE location and date by ``order``.
        """
        if changed_cards is None:
            changed_cards = upsert_card_state(
                self.cards.read(), verdicts, changed_only=True, order=order
            )
        entries = verdicts_to_ledger_entries(verdicts, order)
        if tuple(order) != SEQ_ORDER:
            entries = latest_per_key(entries, self.ledger.key, order)
        run_concurrently(
            self.spark,
            lambda: self.cards.upsert(changed_cards, label),
            lambda: self.ledger.upsert(entries, label, order="seq"),
        )


@contextmanager
def writing_to(spark: SparkSession, out_dir: str | None) -> Iterator[Store]:
    """Yield the store in a job's output directory, holding its lease for the duration of the context."""
    store = Store(spark, resolve_output_path(spark, out_dir))
    with store.lease():
        yield store


class Journal:
    """One consumer's output: its verdicts, which are stored with its checkpoint, and its quarantined messages."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.verdicts = Table(spark, f"{path}/verdicts", schemas.VERDICTS_SCHEMA)
        self.quarantine = Table(spark, f"{path}/quarantine", schemas.QUARANTINE_SCHEMA)
        self.tables = [self.verdicts, self.quarantine]

    def record(self, verdicts: DataFrame, label: str) -> DataFrame:
        """Append verdicts idempotently under ``label`` and return the stored batch. Missing columns are set to null."""
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schemas.VERDICTS_SCHEMA
        }
        for name in verdicts.columns:
            missing_columns.pop(name, None)
        self.verdicts.append(verdicts.withColumns(missing_columns), label)
        return self.verdicts.read_batch(label)
