"""Store a tokenised corpus in binary files with random access by token position.

Tasks write files in the :mod:`tillwatch.llm.addressable_codes` format, with names unique to each attempt. Spark then
commits a manifest of the files written by successful attempts, with each file's global token offset. Readers use
only the manifest, so a lost executor or a speculative task leaves at worst an orphan file.
"""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.addressable_codes import TokenFile, encode_file
from tillwatch.llm.ragged import from_list_array, get_list_offsets, to_list_array
from tillwatch.llm.running import with_exclusive_prefix_sums
from tillwatch.llm.texts import select_id_and_text, iter_text_blocks
from tillwatch.llm.tokenizing import SegmentEncoder, TokenizerFile, pack_token_ids
from tillwatch.operators.sizing import (
    compute_slice_boundaries,
    estimate_input_bytes,
    slice_number,
)
from tillwatch.operators.skew import get_shuffle_partitions
from tillwatch.storage.files import Location
from tillwatch.storage.scratch import materialize

MANIFEST_SCHEMA = (
    "file string, first_token long, tokens long, documents long, bytes long"
)

# Maximum bytes of stored text that one task sorts and encodes. Longer tasks get a better encoder cache hit rate.
RANGE_BYTES = 64 * 2**20

# Bin size for the range join between positions and files: the join key is the position divided by this value.
POSITIONS_PER_KEY = 2**20


@dataclass(frozen=True)
class TokenStore:
    """Token files and their manifest under ``path``, which executors must be able to access through ``pyarrow.fs``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer: TokenizerFile,
        end_id: int,
        *,
        file_tokens: int = 2**22,
    ) -> "TokenStore":
        """Encode each ``text`` in full, append ``end_id``, and store the token ids in ascending ``doc_id`` order.

        A file holds whole documents and is closed once it reaches ``file_tokens`` tokens. ``path`` must not exist yet.
        A null or empty text is stored as just ``end_id``. Every row is stored: null ``doc_id`` values sort first, and
        duplicate ones are ordered by text. An empty input produces a store with no token files.
        """
        spark = documents.sparkSession
        if not 0 <= end_id < 2**24:
            raise ValueError(f"end_id must be from 0 to 2 ** 24 - 1, got {end_id}")
        folder = Location(spark, path)
        if folder.exists():
            raise FileExistsError(f"{path} exists already")
        (folder / "tokens").make_folder()
        store = cls(spark, folder.path)

        # Unlike a global sort, computing the partition boundaries from quantiles reads only the id column.
        texts = select_id_and_text(documents)
        input_bytes = estimate_input_bytes(
            texts, unknown=get_shuffle_partitions(spark) * RANGE_BYTES
        )
        cores = spark.sparkContext.defaultParallelism
        num_partitions = cores * max(1, math.ceil(input_bytes / (cores * RANGE_BYTES)))
        partition_id = slice_number(
            F.col("doc_id"),
            compute_slice_boundaries(texts, F.col("doc_id"), num_partitions),
        )
        sorted_df = texts.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions("doc_id", "text")
        write_fn = partial(
            _write_files,
            store._folder(),
            tokenizer,
            tokenizer.cuts_at_spaces(),
            end_id,
            file_tokens,
        )
        files = materialize(
            sorted_df.mapInArrow(
                write_fn, "file string, tokens long, documents long, bytes long"
            )
        )
        with_exclusive_prefix_sums(
            files, [], ["file"], first_token=F.col("tokens")
        ).write.parquet(f"{store.path}/manifest")
        return store

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its ``first_token`` offset and counts of ``tokens``, ``documents`` and ``bytes``."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def documents(self, packed: bool = False) -> DataFrame:
        """Read every stored document as its ``doc_id``, global ``start`` offset and token ``ids``.

        ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers.
        """
        files = self.manifest().repartition(get_shuffle_partitions(self.spark), "file")
        schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
        return files.mapInArrow(
            partial(_read_documents, self._folder(), packed), schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each row's global ``position``. Null and out-of-range positions are dropped."""
        start = F.col("first_token")
        end = F.col("first_token") + F.col("tokens")
        join_keys = F.sequence(
            F.floor(start / POSITIONS_PER_KEY), F.floor((end - 1) / POSITIONS_PER_KEY)
        )
        position = F.col("position").cast("long")
        requested_df = positions.select(
            position, F.floor(position / POSITIONS_PER_KEY).alias("key")
        )
        matched_df = requested_df.join(
            self.manifest().withColumn("key", F.explode(join_keys)), "key"
        )
        matched_df = matched_df.filter((start <= position) & (position < end)).select(
            "position", "file", "first_token"
        )
        read_fn = partial(_read_tokens, self._folder())
        return matched_df.sortWithinPartitions("position").mapInArrow(
            read_fn, "position long, token int"
        )

    def _folder(self) -> str:
        return Location(self.spark, f"{self.path}/tokens").uri()


def _get_file_system(folder: str) -> fs.FileSystem:
    """Return a PyArrow file system rooted at the given Hadoop URI."""
    system, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
    return fs.SubTreeFileSystem(path, system)


@contextmanager
def _open_token_file(system: fs.FileSystem, name: str) -> Iterator[TokenFile]:
    with system.open_input_file(name) as file:
        yield TokenFile(file)


def _write_files(
    folder: str,
    tokenizer: TokenizerFile,
    cuts_at_spaces: bool,
    end_id: int,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition of documents to token files. File names sort in document order across partitions."""
    system = _get_file_system(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    for index, batch in enumerate(
        _rebatch_by_token_count(
            _encode_batches(batches, tokenizer, cuts_at_spaces, end_id), file_tokens
        )
    ):
        name = f"{partition_id:08d}-{index:08d}-{attempt_id}.dac"
        content = encode_file(batch["doc_id"], batch["ids"])
        with system.open_output_stream(name, compression=None) as file:
            file.write(content)
        entry = {
            "file": name,
            "tokens": len(batch["ids"].values),
            "documents": batch.num_rows,
            "bytes": len(content),
        }
        yield pa.RecordBatch.from_pylist([entry])


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: TokenizerFile,
    cuts_at_spaces: bool,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for block in iter_text_blocks(batches):
        encoder = encoder or SegmentEncoder(tokenizer.library_encoder(), cuts_at_spaces)
        ids, offsets = from_list_array(encoder(block["text"]))
        terminated_ids = to_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"doc_id": block["doc_id"], "ids": terminated_ids})


def _rebatch_by_token_count(
    blocks: Iterator[pa.RecordBatch], file_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents, flushing each batch once it reaches ``file_tokens`` tokens. The last may be smaller."""
    buffer, remaining_tokens = [], file_tokens
    for block in blocks:
        while block.num_rows:
            offsets = get_list_offsets(block["ids"])
            rows_to_take = min(
                block.num_rows, max(1, int(np.searchsorted(offsets, remaining_tokens)))
            )
            buffer.append(block[:rows_to_take])
            block = block[rows_to_take:]
            remaining_tokens = remaining_tokens - offsets[rows_to_take]
            if remaining_tokens <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_tokens = [], file_tokens
    if buffer:
        yield pa.concat_batches(buffer)


def _read_documents(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system = _get_file_system(folder)
    for batch in batches:
        for entry in batch.to_pylist():
            with _open_token_file(system, entry["file"]) as file:
                doc_ids, ids = file.documents()
            starts = entry["first_token"] + get_list_offsets(ids)[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "ids": pack_token_ids(ids) if packed else ids,
                }
            )


def _read_tokens(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system = _get_file_system(folder)
    for batch in batches:
        offsets, first_rows = np.unique(
            batch["first_token"].to_numpy(), return_index=True
        )
        for offset, row, positions in zip(
            offsets, first_rows, np.split(batch["position"].to_numpy(), first_rows[1:])
        ):
            with _open_token_file(system, batch["file"][row].as_py()) as file:
                yield pa.record_batch(
                    {"position": positions, "token": file.take(positions - offset)}
                )
