"""Document scoring with a class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Texts are split on ASCII whitespace,
ASCII letters are lowercased, and one end token is appended to each text.

Every training word is counted, and the full vocabulary stays in a DataFrame. Only the most frequent words, which
are also the keys that would skew a join, are broadcast to tasks. The remaining (rare) words are looked up with a
join, once per text block that contains them, during both training and scoring.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.hashing import splitmix64
from tillwatch.llm.packing import pack_numbers, unpack_numbers
from tillwatch.llm.ragged import lengths_to_offsets, to_list_array
from tillwatch.llm.running import with_exclusive_prefix_sums
from tillwatch.llm.texts import (
    TokenizedTexts,
    from_byte_buffer,
    select_id_and_text,
    to_byte_buffer,
    split_words,
    iter_text_blocks,
    sanitize_text,
)
from tillwatch.llm.word_classes import (
    END,
    GROUP_BIGRAMS_SCHEMA,
    Teams,
    WordClasses,
    cluster_units,
)
from tillwatch.operators.sizing import estimate_input_bytes
from tillwatch.storage.scratch import materialize, materialize_and_count, scratch_scope

# Words too infrequent to be clustered individually are pooled by a hash of their trailing bytes.
MIN_OCCURRENCES = 10
POOLS, ENDING_BYTES = 1024, 3

# Longer words are never broadcast, regardless of frequency, to keep the broadcast size bounded.
MAX_BROADCAST_WORD_LENGTH = 64

# Sentinel unit in the vocabulary for a word that uses its suffix pool's unit.
POOLED = -1

# One row per text block: its packed tokens, its distinct non-broadcast words, and their suffix pools.
BLOCK_SCHEMA = "tokens binary, others array<binary>, pools binary"

# Approximate number of tokens per batch when counting bigrams.
TOKEN_BATCH_SIZE = 2**20

# Target stored bytes per join task, for the vocabulary (build side) and the blocks (probe side).
JOINED_VOCABULARY_BYTES = 2**21
JOINED_BLOCK_BYTES = 2**26

# Columns the join returns for each matched word, and the approximate number of matches packed per batch.
FOUND = ("place", "unit", "count")
FOUND_AT_ONCE = 2**18


@dataclass(frozen=True)
class Lexicon:
    """Lookup table of the most frequent ``words``, with their ``counts`` and ``word_units``.

    ``own_units`` is the number of words in the full vocabulary that have a dedicated clustering unit.
    """

    words: pa.Array
    counts: np.ndarray
    word_units: np.ndarray
    own_units: int

    @property
    def units(self) -> int:
        return 1 + self.own_units + POOLS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count, or its suffix pool and 0 if it is not in the lexicon."""
        indices = (
            pc.index_in(words.cast(self.words.type), self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        units = _resolve_pooled_units(
            np.append(self.word_units, POOLED)[indices], self.pools(words)
        )
        return units, np.append(self.counts, 0)[indices]

    def split(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
        """Tokenize ``texts`` and compute the :meth:`look_up` result for the distinct words in one hashing pass."""
        words = split_words(texts, known=self.words)
        pools = self.pools(words.distinct[len(self.words) :])
        return (
            words,
            np.append(self.word_units, pools),
            np.append(self.counts, np.zeros_like(pools)),
        )

    def pools(self, words: pa.Array) -> np.ndarray:
        """Return each word's suffix pool unit, the fallback for words without a dedicated unit."""
        data, offsets = to_byte_buffer(words)
        suffixes = np.zeros(len(words), np.uint64)
        for i in range(1, ENDING_BYTES + 1):
            suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        return 1 + self.own_units + (splitmix64(suffixes) % POOLS).astype(np.int64)


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    Attributes:
        vocabulary: materialized table of every training ``word`` (binary), with its ``count`` and ``unit``.
        lexicon: the most frequent vocabulary words.
        classes: the class of each unit, and the class bigram counts from training.
        class_words: number of distinct training tokens in each class.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    classes: WordClasses
    class_words: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.classes.bigrams.sum())

    def step_scores(self) -> np.ndarray:
        """Return the log10 probability that a given unseen word of class j follows class i, for every pair (i, j).

        A word seen c times is c + 1 times as likely: emissions use add-one smoothing, reserving mass for one unseen
        word in every class except the end class. Transitions are smoothed towards the class frequencies.
        """
        bigrams = self.classes.bigrams
        num_classes = len(self.class_words)
        token_counts = bigrams.sum(axis=1)
        frequencies = (token_counts + 1) / (token_counts.sum() + num_classes)
        transitions = (bigrams + num_classes * frequencies) / (
            token_counts[:, None] + num_classes
        )
        emission_totals = token_counts + self.class_words + 1
        emission_totals[END] = token_counts[END] + 1
        return np.log10(transitions / emission_totals)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each (``doc_id``, ``text``) row independently, including duplicate rows and null ids.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10 probability of the
        text), per-token ``perplexity``, and ``base_score`` (an add-one unigram baseline). A null or empty text
        consists of the end token only.
        """
        end_count = int(self.classes.bigrams[END].sum())
        schema = f"{BLOCK_SCHEMA}, doc_id array<long>, known array<long>, weight array<double>"
        blocks = select_id_and_text(documents).mapInArrow(
            partial(_score_common_words, self.lexicon, self.classes), schema
        )
        scored = _join_rare_words(blocks, self.vocabulary).mapInArrow(
            partial(
                _finalize_scores, self.classes.of_unit, self.step_scores(), end_count
            ),
            "doc_id long, n_tokens long, n_known long, weight double, steps double",
        )
        weight = F.col("weight")
        log_unigram_total = float(
            np.log10(self.train_tokens + self.class_words.sum() + 1)
        )
        return scored.select(
            "doc_id",
            "n_tokens",
            "n_known",
            (weight - F.col("n_tokens") * log_unigram_total).alias("base_score"),
            (weight + F.col("steps")).alias("score"),
            F.pow(10.0, -(weight + F.col("steps")) / F.col("n_tokens")).alias(
                "perplexity"
            ),
        )


def train_class_model(
    documents: DataFrame,
    *,
    classes: int = 64,
    sweeps: int = 4,
    carried_words: int = 2**17,
) -> ClassModel:
    """Count all words and bigrams in ``text``, and cluster the words with the exchange algorithm.

    Words that occur at least ``MIN_OCCURRENCES`` times are clustered individually. Less frequent and unseen words
    are pooled by suffix. Every word keeps its own count.

    Args:
        classes: number of classes, including the end token's class.
        sweeps: maximum number of exchange passes over the words.
        carried_words: how many of the most frequent words to broadcast to tasks. Does not affect scores.

    Duplicate rows are counted, and null text is treated as empty. Empty input yields a model with no known tokens.
    """
    if classes < 2 or sweeps < 0 or carried_words < 0:
        raise ValueError(
            "classes must be at least 2, and sweeps and carried_words at least 0"
        )
    texts = documents.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    vocabulary, num_word_units = _assign_units(
        materialize(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    )
    unpooled_words = vocabulary.filter(F.col("unit") != POOLED)
    lexicon = _build_lexicon(unpooled_words, carried_words, num_word_units)

    unit_groups = Teams.of_corpus(
        lexicon.units, vocabulary.agg(F.sum("count")).first()[0] or 0
    )
    with scratch_scope():
        blocks = _join_rare_words(
            texts.mapInArrow(partial(_build_training_blocks, lexicon), BLOCK_SCHEMA),
            unpooled_words,
        )
        bigrams = blocks.mapInArrow(
            partial(_count_bigrams, unit_groups), GROUP_BIGRAMS_SCHEMA
        )
        word_classes = cluster_units(bigrams, unit_groups, classes, sweeps)

    def classify(words: pa.Array, units: pa.Array) -> pa.Array:
        return pa.array(
            word_classes.of_unit[
                _resolve_pooled_units(units.to_numpy(), lexicon.pools(words))
            ],
            pa.int64(),
        )

    class_sizes = np.zeros(classes, np.int64)
    class_sizes[END] = word_classes.bigrams.any()
    for class_id, num_words in (
        vocabulary.groupBy(F.arrow_udf(classify, "long")("word", "unit"))
        .count()
        .collect()
    ):
        class_sizes[class_id] = num_words
    return ClassModel(vocabulary, lexicon, word_classes, class_sizes)


def _assign_units(word_counts: DataFrame) -> tuple[DataFrame, int]:
    """Give frequent words a 1-based ``unit`` by descending count; return the vocabulary and the number assigned."""
    is_frequent = F.col("count") >= MIN_OCCURRENCES
    ranked = with_exclusive_prefix_sums(
        word_counts.filter(is_frequent), [], [F.desc("count"), "word"], unit=F.lit(1)
    )
    unpooled_words, num_word_units = materialize_and_count(
        ranked.withColumn("unit", F.col("unit") + 1)
    )
    return (
        unpooled_words.unionByName(
            word_counts.filter(~is_frequent).withColumn("unit", F.lit(POOLED))
        ),
        num_word_units,
    )


def _build_lexicon(
    unpooled_words: DataFrame, carried_words: int, num_word_units: int
) -> Lexicon:
    top = unpooled_words.filter(
        (F.col("unit") <= carried_words)
        & (F.length("word") <= MAX_BROADCAST_WORD_LENGTH)
    ).toArrow()
    return Lexicon(
        top["word"].combine_chunks(),
        top["count"].to_numpy(),
        top["unit"].to_numpy(),
        num_word_units,
    )


def _resolve_pooled_units(units: np.ndarray, pools: np.ndarray) -> np.ndarray:
    return np.where(units == POOLED, pools, units)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(block["text"])
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )


def _build_block_row(
    words: TokenizedTexts,
    units: np.ndarray,
    is_rare: np.ndarray,
    labels: np.ndarray,
    num_labels: int,
) -> dict:
    """Build one ``BLOCK_SCHEMA`` row.

    Each token is encoded as ``END``, its word's label, or ``num_labels`` plus the word's index in ``others``.
    """
    labels = np.where(is_rare, num_labels + lengths_to_offsets(is_rare)[:-1], labels)
    return {
        "tokens": [pack_numbers(np.insert(labels[words.codes], words.bounds[1:], END))],
        "others": to_list_array(
            words.distinct.filter(is_rare), lengths_to_offsets([is_rare.sum()])
        ),
        "pools": [pack_numbers(units[is_rare])],
    }


def _join_rare_words(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each block's ``others`` with ``found``: the index, unit and count of each vocabulary match."""
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    num_partitions = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        estimate_input_bytes(vocabulary, unknown=0) // JOINED_VOCABULARY_BYTES,
        estimate_input_bytes(blocks, unknown=0) // JOINED_BLOCK_BYTES,
    )
    matches = (
        blocks.select("block", F.posexplode("others").alias("place", "word"))
        .repartition(num_partitions, "word")
        .join(
            vocabulary.repartition(num_partitions, "word").hint("shuffle_hash"), "word"
        )
        .select("block", *FOUND)
        .mapInArrow(_pack_vocabulary_matches, "block long, found binary")
        .groupBy("block")
        .agg(F.collect_list("found").alias("found"))
    )
    return blocks.drop("others").join(matches, "block", "left")


def _pack_vocabulary_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack the ``FOUND`` columns into binary values by block. Collecting per word would cost more than the join."""
    arrays = (
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    )
    for rows in _rebatch_arrays(arrays, FOUND_AT_ONCE):
        rows = rows.take(np.argsort(rows[:, 0]), axis=0)
        block_starts = np.flatnonzero(np.diff(rows[:, 0], prepend=-1))
        offsets = np.append(block_starts, len(rows)) * len(FOUND) * rows.itemsize
        yield pa.record_batch(
            {
                "block": rows[block_starts, 0],
                "found": from_byte_buffer(rows[:, 1:].tobytes(), offsets),
            }
        )


def _rebatch_arrays(
    arrays: Iterator[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate ``arrays`` into batches of roughly ``batch_size`` rows."""
    buffer, num_rows = [], 0
    for array in arrays:
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= batch_size:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _unpack_joined_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each row from :func:`_join_rare_words` with its tokens and the units and counts of its rare words."""
    for batch in batches:
        for values in zip(*batch.columns):
            block = dict(zip(batch.schema.names, values))
            tokens, units = (
                unpack_numbers(block[name].as_py()) for name in ("tokens", "pools")
            )
            counts = np.zeros_like(units)
            if block["found"].is_valid:
                packed_matches, _ = to_byte_buffer(block["found"].values)
                indices, matched_units, matched_counts = (
                    packed_matches.view(np.int64).reshape(-1, len(FOUND)).T
                )
                units[indices], counts[indices] = (
                    _resolve_pooled_units(matched_units, units[indices]),
                    matched_counts,
                )
            yield block, tokens, units, counts


def _build_training_blocks(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words, units, counts = lexicon.split(block["text"])
        yield pa.record_batch(
            _build_block_row(words, units, counts == 0, units, lexicon.units)
        )


def _count_bigrams(
    teams: Teams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_unit_sequences() -> Iterator[np.ndarray]:
        for _, tokens, units, _ in _unpack_joined_blocks(batches):
            is_rare = tokens >= teams.units
            tokens[is_rare] = units[tokens[is_rare] - teams.units]
            yield tokens

    return map(teams.bigrams, _rebatch_arrays(iter_unit_sequences(), TOKEN_BATCH_SIZE))


def _score_common_words(
    lexicon: Lexicon, classes: WordClasses, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield class-labelled blocks with each text's number of lexicon words and their summed log10(count + 1)."""
    for block in iter_text_blocks(batches):
        words, units, counts = lexicon.split(block["text"])
        text_columns = {
            "doc_id": block["doc_id"],
            "known": np.diff(
                lengths_to_offsets((counts > 0)[words.codes])[words.bounds]
            ),
            "weight": np.bincount(
                words.owners(), np.log10(counts + 1)[words.codes], block.num_rows
            ).astype(np.float64),
        }
        row = _build_block_row(
            words, units, counts == 0, classes.of_unit[units], len(classes.bigrams)
        )
        list_columns = {
            name: to_list_array(values, lengths_to_offsets([block.num_rows]))
            for name, values in text_columns.items()
        }
        yield pa.record_batch(row | list_columns)


def _finalize_scores(
    class_of_unit: np.ndarray,
    step_scores: np.ndarray,
    ends: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each text's class transition scores into ``steps``, and add its rare words and end token to ``weight``."""
    labels = np.arange(len(step_scores))
    for block, tokens, units, counts in _unpack_joined_blocks(batches):
        classes = np.append(labels, class_of_unit[units])[tokens]
        counts = np.append((labels == END) * ends, counts)
        offsets = np.append(0, 1 + np.flatnonzero(tokens == END))
        sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].values,
                "n_tokens": np.diff(offsets),
                "n_known": block["known"].values.to_numpy()
                + sum_per_text((counts > 0)[tokens], dtype=np.int64),
                "weight": block["weight"].values.to_numpy()
                + sum_per_text(np.log10(counts + 1)[tokens]),
                "steps": sum_per_text(step_scores[np.roll(classes, 1), classes]),
            }
        )
