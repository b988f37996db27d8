"""A distributed Bloom filter stored as a DataFrame, so it never has to fit on one machine to be built or probed.

All bits for a key fall in a single 64-bit word, so building is a ``bit_or`` per word and probing is an
equi-join on the word index. At two keys per word, the filter uses 32 bits per key and has a false
positive rate of about 1 in 2,000.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS_PER_WORD = 2
BITS_SET_PER_KEY = 8

# Fixed word count for broadcast filters. Additional keys only raise the false positive rate.
BLOOM_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``n_words`` words that stores only the non-zero ``words`` (``word_no``, ``bits``)."""

    words: DataFrame
    n_words: int

    @classmethod
    def build(
        cls, keys: DataFrame, key_col: str, n_words: int | None = None
    ) -> "BloomFilter":
        """Build a filter from the distinct values in ``keys``, sized by row count unless ``n_words`` is given."""
        n_words = n_words or max(1, math.ceil(keys.count() / KEYS_PER_WORD))
        words = keys.groupBy(_word_index(key_col, n_words).alias("word_no")).agg(
            F.bit_or(_bit_mask(key_col)).alias("bits")
        )
        return cls(words, n_words)

    def save(self, path: str) -> None:
        self.words.withColumn(
            "n_words", F.lit(self.n_words).cast("long")
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        stored = spark.read.schema("word_no long, bits long, n_words long").parquet(
            path
        )
        first_row = stored.select("n_words").first()
        return cls(stored.drop("n_words"), first_row.n_words if first_row else 1)

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a non-null boolean ``output_col`` that is true for all inserted keys and for false positives."""
        joined = df.withColumn("word_no", _word_index(key_col, self.n_words)).join(
            self.words, "word_no", "left"
        )
        mask = _bit_mask(key_col)
        return joined.select(
            *df.columns,
            F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias(output_col)
        )


def bloom_prefilter(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``keys``, plus false positives. Use before a join to avoid shuffling the rest."""
    return split_by_bloom_filter(df, keys, key_cols)[0]


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``keys`` and definite non-matches."""
    digest = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in key_cols)
    ).alias("_digest")
    words = BloomFilter.build(keys.select(digest), "_digest", BLOOM_FILTER_WORDS).words
    probed = BloomFilter(F.broadcast(words), BLOOM_FILTER_WORDS).probe(
        df.select("*", digest), "_digest", "_passes"
    )
    return probed.filter("_passes").select(*df.columns), probed.filter(
        "NOT _passes"
    ).select(*df.columns)


def _word_index(key_col: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(n_words))


def _bit_mask(key_col: str) -> Column:
    """Build a key's bit mask within its word, using six bits of a second hash for each bit position."""
    digest = F.xxhash64(key_col, F.lit("bits"))
    positions = [
        F.shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_SET_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
