"""Quaybook turns fish-landing ledgers and crosstabs into clean monthly tables on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
