"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum an integer column over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(col_name))), F.lit(0).cast("long"))
