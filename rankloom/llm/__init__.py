"""Operators that prepare training data for language models: filtering, deduplication, scoring, mixing, packing.

Spark handles partitioning, shuffles, joins and aggregation; NumPy and Arrow process bounded batches within each task.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
