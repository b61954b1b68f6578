"""Spark jobs that prepare, embed, forecast, classify and monitor large collections of time series."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
