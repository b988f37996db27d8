"""Projections that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how many downstream filters use them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse every message and date several times. A generator blocks that predicate pushdown, while
    filters on the other columns are still pushed down to the scan.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
