"""Small synthetic test corpora. Any low-quality text is intentional."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = "size count word row rank score kept keep shard slot ids copies source_key node views a.b _range".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Éa ÉA éa   x\x00y \x1c İstanbul ΟΔΟΣ é 🙂👍🏽 漢字 ½ ٣",
    "it's  two  spaces \n\n and a  <|endoftext|> mark<|startoftext|>'ll \u0085 　 end \n ",
    "a" * 3000,
    "ab " * 2000,
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Different seeds produce texts with no word sequences in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 7)))
        for _ in range(num_words)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, unusual and very long texts, extreme IDs, and duplicate texts and rows."""
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 30_000)),
        *[" ".join(generate_words(1, 40))] * 2,
    ]
    rows = [
        (doc_id, text, "en", f"source {doc_id % 2}", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    duplicate_row = (2**63 - 1, " ".join(generate_words(2, 30)), None, None, None)
    min_id_row = (-(2**63), "the lowest id", "", "", -1)
    null_id_row = (None, "a row without an id", "en", "x", 5)
    return [*rows, duplicate_row, duplicate_row, min_id_row, null_id_row]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing fields with nulls and adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    extra_columns = [F.lit("x").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .select("*", *extra_columns)
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
