"""Parquet tables with atomic, idempotent writes.

Plain Parquet has no MERGE, and overwriting a directory loses data if the job fails partway. Each write therefore
goes to a new numbered directory, and is committed by creating an empty marker file next to it::

    ledger/00000001/    ledger/_00000001.base.initial
    ledger/00000002/    ledger/_00000002.part.tills.0

A write's label is its idempotency key: repeating a label is a no-op, which makes micro-batch retries and job
restarts safe. Nothing is overwritten or deleted, so concurrent readers are unaffected. A table has one writer
at a time, and a table instance sees the commits that existed when it was created, plus its own.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.operators.bloom import split_by_bloom_filter
from tillwatch.operators.keyed import (
    KEY_HASH,
    key_hash,
    latest_per_key,
    repeated_keys,
    upsert,
)
from tillwatch.operators.sizing import estimate_input_bytes
from tillwatch.schemas import LONG, build_schema
from tillwatch.storage.files import Location

# Commit kinds: the initial snapshot, which all parts are applied on top of; a full snapshot, which supersedes all
# earlier commits; an incremental part; or a merge of the newest parts, whose label starts with the number merged.
BASE = "base"
WHOLE = "whole"
PART = "part"
MERGED = "merged"
LABEL_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
MARKER_PATTERN = re.compile(
    rf"_([0-9]+)\.({BASE}|{WHOLE}|{PART}|{MERGED})\.({LABEL_PATTERN.pattern})"
)

PARTS_PER_MERGE = 16

# Large snapshots and merged parts of a keyed table are bucketed by key hash into directories of about this size.
BUCKET_BYTES = 64 * 2**20
BUCKET_PATTERN = re.compile(r"bucket_of_([0-9]+)=([0-9]+)")

# Orders the upserted versions of a key. These columns are null for snapshot rows, which therefore sort first.
ROW_VERSION_SCHEMA = build_schema(write_no=LONG, row_no=LONG)


class Commit(NamedTuple):
    """A committed write. ``merges`` is its compaction level: the number of successive merges that produced it."""

    number: int
    path: str
    merges: int = 0


class Table:
    """An append-only table, written in batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.location = Location(spark, path)
        self.reload()

    def reload(self) -> None:
        """Reload the commit markers to pick up writes from other table instances."""
        names = self.location.names()
        self._numbers = count(
            1 + max((int(name) for name in names if name.isdecimal()), default=0)
        )
        self._writes: dict[str, Commit] = {}
        self._base: list[Commit] = []
        self._parts: list[Commit] = []
        for marker in sorted(
            filter(None, map(MARKER_PATTERN.fullmatch, names)),
            key=lambda marker: int(marker[1]),
        ):
            self._admit(int(marker[1]), marker[2], marker[3])

    def checkpoint(self) -> str:
        """Return the checkpoint location for the stream that writes to this table.

        A stream that lost its checkpoint would restart its batch IDs from 0, and those batches would be skipped as
        duplicates. A table with commits but no checkpoint therefore raises an error.
        """
        checkpoint_dir = self.location / "_checkpoint"
        if self.exists() and not checkpoint_dir.exists():
            raise FileNotFoundError(
                f"the saved progress {checkpoint_dir.path} is missing; start again under a new name"
            )
        return checkpoint_dir.path

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._writes)

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self._writes

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first, excluding merge commits."""
        return [label for label, commit in self._writes.items() if not commit.merges]

    def version(self) -> int:
        """Return the latest commit number, which increases monotonically, or 0 if there are no commits."""
        return max((commit.number for commit in self._base + self._parts), default=0)

    def append(self, df: DataFrame, label: str) -> None:
        self._write(df.select(*self.schema.names), PART, label)

    def read(self) -> DataFrame:
        return self._scan(_get_commit_paths(self._parts), self.schema)

    def read_batch(self, label: str) -> DataFrame:
        """Read only the rows committed under ``label``."""
        return self._scan([self._writes[label].path], self.schema)

    def tidy(self) -> None:
        """Run tiered compaction: merge the newest parts once ``PARTS_PER_MERGE`` of them reach the same level.

        When called after every batch, this keeps both read amplification (directories opened) and write amplification
        (rewrites per row) logarithmic in the number of batches. The snapshot is never rewritten.
        """
        while True:
            candidates = list(
                takewhile(
                    lambda part: part.merges <= self._parts[-1].merges,
                    reversed(self._parts),
                )
            )
            if len(candidates) < PARTS_PER_MERGE:
                return
            self._merge_newest(len(candidates))

    def superseded(self) -> list[str]:
        """Return the directories that new readers don't need, for a retention policy to expire. Their markers must be kept."""
        active_paths = set(_get_commit_paths(self._base + self._parts))
        return [
            path
            for path in _get_commit_paths(self._writes.values())
            if path not in active_paths
        ]

    def _merge_newest(self, num_parts: int) -> None:
        self._write(
            self._merged(self._parts[-num_parts:]),
            MERGED,
            f"{num_parts}-parts-up-to-{self.version()}",
        )

    def _merged(self, parts: Sequence[Commit]) -> DataFrame:
        return self._scan(_get_commit_paths(parts), self.schema)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _write(self, df: DataFrame, kind: str, label: str | None) -> Commit:
        if label in self._writes:
            return self._writes[label]
        if label and not LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-', got {label!r}"
            )
        version = next(self._numbers)
        label = label or f"{version:08d}"
        self._store(df, kind, version, self._folder(version))
        (self.location / f"_{version:08d}.{kind}.{label}").create_marker()
        return self._admit(version, kind, label)

    def _store(self, df: DataFrame, kind: str, version: int, path: str) -> None:
        df.write.parquet(path)

    def _folder(self, version: int) -> str:
        return f"{self.location.path}/{version:08d}"

    def _admit(self, version: int, kind: str, label: str) -> Commit:
        commit = Commit(version, self._folder(version))
        if kind == PART:
            self._parts.append(commit)
        elif kind == MERGED:
            merged_slice = slice(-int(label.partition("-")[0]), None)
            commit = commit._replace(
                merges=1 + max(part.merges for part in self._parts[merged_slice])
            )
            self._parts[merged_slice] = [commit]
        elif kind == BASE:
            self._base = [commit]
        else:
            self._base, self._parts = [commit], []
        self._writes[label] = commit
        return commit


class KeyedTable(Table):
    """A merge-on-read table with one row per key and last-write-wins semantics.

    An upsert stores only the changed rows, so its cost is independent of the table size. Reads apply the
    changes to the latest snapshot, and :meth:`compact` writes the result as a new snapshot.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._buckets: dict[str, tuple[int, dict[int, str]]] = {}

    def is_loaded(self) -> bool:
        """Return whether the table has a snapshot, rather than only upserts."""
        return bool(self._base)

    def load(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table is loaded. Upserts take precedence and may run concurrently."""
        if not self.is_loaded():
            self._write(df.select(*self.schema.names), BASE, "initial")

    def replace(
        self, df: DataFrame, label: str | None = None, notes: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``df``, which may be derived from the table itself.

        Returns the stored rows, including the extra columns in ``notes``, which are not part of the table schema.
        """
        df = df.select(*self.schema.names, *notes)
        return self._scan([self._write(df, WHOLE, label).path], df.schema)

    def upsert(
        self, df: DataFrame, label: str | None = None, order: str | None = None
    ) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key. Keys must not be null.

        Duplicate keys are allowed if the integer column ``order`` identifies the latest row.
        """
        row_no = (F.col(order) if order else F.lit(0)).cast(LONG).alias("row_no")
        self._write(df.select(*self.schema.names, row_no), PART, label)

    def read(self, initial_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, using ``initial_df`` as the snapshot if the table isn't loaded.

        If the changes are small, the snapshot is read without a shuffle.
        """
        base_df = (
            self._scan(_get_commit_paths(self._base), self.schema)
            if self._base or initial_df is None
            else initial_df
        )
        if not self._parts:
            return base_df
        updates_df = self._merged(self._parts).select(*self.schema.names)
        return (
            upsert(base_df, updates_df, self.key)
            if self._base or initial_df is not None
            else updates_df
        )

    def read_in_place(self, duplicate_keys: DataFrame) -> DataFrame:
        """Return the same rows as :meth:`read`, given the materialized :meth:`repeated_keys` or a superset.

        Only rows with those keys are shuffled, regardless of the size of the changes.
        """
        if not self._parts:
            return self.read()
        hash_col = key_hash(self.key)
        (candidate_base, unique_base), (candidate_updates, unique_updates) = (
            split_by_bloom_filter(
                self._scan_stamped(_get_commit_paths(commits)).select("*", hash_col),
                duplicate_keys,
                [KEY_HASH],
            )
            for commits in (self._base, self._parts)
        )
        deduplicated_df = upsert(
            candidate_base,
            latest_per_key(candidate_updates, self.key, ROW_VERSION_SCHEMA.names),
            self.key,
        )
        return (
            unique_base.unionByName(unique_updates)
            .unionByName(deduplicated_df)
            .select(*self.schema.names)
        )

    def repeated_keys(self) -> DataFrame:
        """Return the hashes of keys for which an upsert may have superseded a row that is still stored."""
        return repeated_keys(
            self.all_versions() if self._parts else self._scan([], self.schema),
            self.key,
        )

    def all_versions(self) -> DataFrame:
        """Return the current rows plus any superseded versions that compaction has not yet removed."""
        return self._scan(_get_commit_paths(self._base + self._parts), self.schema)

    def upserted_since(self, version: int) -> DataFrame:
        """Return the rows of :meth:`all_versions` that were upserted after ``version`` and are not yet in a snapshot."""
        df = self._scan_stamped(
            [part.path for part in self._parts if part.number > version]
        )
        return df.filter(F.col("write_no") > version).select(*self.schema.names)

    def written_since(self, version: int) -> DataFrame:
        """Return the latest row for each key written after ``version``. The result may also include older rows."""
        base, parts = (
            [commit for commit in commits if commit.number > version]
            for commits in (self._base, self._parts)
        )
        return self.read() if base else self._merged(parts).select(*self.schema.names)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys, using bucket pruning on large commits."""
        layouts = {
            commit.path: self._layout(commit) for commit in self._base + self._parts
        }
        max_buckets = max(
            (num_buckets for num_buckets, _ in layouts.values()), default=1
        )
        bucket_ids = (
            [
                bucket
                for (bucket,) in keys.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            if max_buckets > 1
            else [0]
        )
        paths = [
            bucket_paths[bucket]
            for num_buckets, bucket_paths in layouts.values()
            for bucket in {bucket % num_buckets for bucket in bucket_ids}
            & bucket_paths.keys()
        ]
        versions = self._scan_stamped(paths).join(keys, self.key, "left_semi")
        return (
            latest_per_key(versions, self.key, ROW_VERSION_SCHEMA.names)
            if self._parts
            else versions
        ).select(*self.schema.names)

    def compact(self, min_upserts: int = 1) -> None:
        """Compact once ``min_upserts`` parts are pending: into a new snapshot, or one part if the table isn't loaded."""
        if len(self._parts) >= min_upserts and self.is_loaded():
            self.replace(self.read())
        elif len(self._parts) >= max(min_upserts, 2):
            self._merge_newest(len(self._parts))

    def _store(self, df: DataFrame, kind: str, version: int, path: str) -> None:
        if kind == PART:
            df.withColumn("write_no", F.lit(version).cast(LONG)).write.parquet(path)
        elif (
            min_buckets := math.ceil(estimate_input_bytes(df, unknown=0) / BUCKET_BYTES)
        ) > 1:
            # Round up to a power of two, so a key's bucket in a coarser layout can be derived from a finer one.
            num_buckets = 2 ** (min_buckets - 1).bit_length()
            bucket_col = f"bucket_of_{num_buckets}"
            bucketed_df = df.withColumn(
                bucket_col, self._bucket(num_buckets)
            ).repartitionById(num_buckets, bucket_col)
            bucketed_df.write.parquet(path, partitionBy=bucket_col)
        else:
            df.write.parquet(path)

    def _bucket(self, num_buckets: int) -> Column:
        key_cols = (F.col(name).cast(self.schema[name].dataType) for name in self.key)
        return F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets)).cast("int")

    def _layout(self, commit: Commit) -> tuple[int, dict[int, str]]:
        """Return a commit's bucket count and the paths of its non-empty buckets."""
        if not commit.merges and commit not in self._base:
            return 1, {0: commit.path}
        if commit.path not in self._buckets:
            matches = list(
                filter(
                    None,
                    map(
                        BUCKET_PATTERN.fullmatch,
                        Location(self.spark, commit.path).names(),
                    ),
                )
            )
            bucket_paths = {
                int(match[2]): f"{commit.path}/{match[0]}" for match in matches
            }
            self._buckets[commit.path] = (
                (int(matches[0][1]), bucket_paths) if matches else (1, {0: commit.path})
            )
        return self._buckets[commit.path]

    def _scan_stamped(self, paths: Sequence[str]) -> DataFrame:
        return self._scan(paths, StructType([*self.schema, *ROW_VERSION_SCHEMA]))

    def _merged(self, parts: Sequence[Commit]) -> DataFrame:
        return latest_per_key(
            self._scan_stamped(_get_commit_paths(parts)),
            self.key,
            ROW_VERSION_SCHEMA.names,
        )


def _get_commit_paths(commits: Sequence[Commit]) -> list[str]:
    return [commit.path for commit in commits]


class PartitionedTable(Table):
    """A table partitioned by one column, where each partition can be replaced independently."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_col: str
    ):
        super().__init__(spark, path, schema)
        self.column = partition_col

    def publish(self, df: DataFrame) -> None:
        """Atomically replace the partitions present in ``df``, leaving the others unchanged."""
        self._write(df.select(*self.schema.names), PART, None)

    def _store(self, df: DataFrame, kind: str, version: int, path: str) -> None:
        df.write.parquet(path, partitionBy=self.column)

    def partitions(self) -> dict[str, Location]:
        """Map each partition value, as encoded in its directory name, to the directory of its latest version."""
        prefix = f"{self.column}="
        commit_dirs = (
            Location(self.spark, commit.path) for commit in self._writes.values()
        )
        return {
            name.removeprefix(prefix): commit_dir / name
            for commit_dir in commit_dirs
            for name in commit_dir.names()
            if name.startswith(prefix)
        }

    def read(self) -> DataFrame:
        """Read the latest version of each partition. Filtering on the partition column enables partition pruning."""
        paths_by_commit = defaultdict(list)
        for partition_dir in self.partitions().values():
            paths_by_commit[partition_dir.path.rpartition("/")[0]].append(
                partition_dir.path
            )
        reader = self.spark.read.schema(self.schema)
        dfs = [
            reader.option("basePath", base_path).parquet(*paths)
            for base_path, paths in paths_by_commit.items()
        ]
        return reduce(
            DataFrame.unionByName, dfs or [self._scan([], self.schema)]
        ).select(*self.schema.names)
