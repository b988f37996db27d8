"""Batch and streaming fraud screening for card payments on Apache Spark."""

import sys

from pyspark import cloudpickle

from tillwatch.config import ControlChart, Limits

__all__ = ["ControlChart", "Limits"]

# Pickle the few functions that tasks run by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
