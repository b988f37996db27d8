"""Slice boundaries that persist across restarts."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType

from tillwatch.functions.constants import typed_literal
from tillwatch.schemas import LONG, build_schema
from tillwatch.storage.tables import Table


class SliceBoundaryStore(Table):
    """A job's input slice boundaries. Retries skip completed slices by label, so they must reuse the same boundaries."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, build_schema(cuts=ArrayType(LONG)))

    def recall(
        self, label: str, compute_boundaries: Callable[[], list[int]]
    ) -> list[int]:
        """Return the boundaries saved under ``label``, computing and saving them if there are none."""
        if self.has(label):
            return self.read_batch(label).first().cuts
        boundaries = compute_boundaries()
        self.append(
            self.spark.range(1, numPartitions=1).select(
                typed_literal(boundaries, ArrayType(LONG)).alias("cuts")
            ),
            label,
        )
        return boundaries
