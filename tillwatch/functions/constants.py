"""Small lookup tables as literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def typed_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Convert nested lists and dicts to one ``data_type`` literal. ``lit`` would build an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
