"""Sales aggregation, demand forecasting, anomaly detection and reorder points for a retail chain, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so executors can run them without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
