"""Pannier: shopping-basket recommendation on Spark, from raw exports to logged recommendations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the numpy kernels with their tasks so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
