"""Data mining jobs on Apache Spark: record linkage, recommendation, classification, clustering and text."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

DEFAULT_SEED = 7

# Pickle the NumPy helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
