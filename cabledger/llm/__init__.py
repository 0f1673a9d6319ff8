"""Text preparation for LLM training: filtering, deduplication, formatting and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
