"""Batch and streaming server-metrics analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few Python helpers that run inside tasks by value, so this package doesn't need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
