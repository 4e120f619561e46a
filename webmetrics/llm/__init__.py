"""Operators that turn raw text into training data: filtering, deduplication, search, formatting and packing."""

import sys

from pyspark import cloudpickle

# Executors get this package's functions with each task, so it needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
