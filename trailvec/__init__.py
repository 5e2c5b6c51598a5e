"""Build reading sessions and article vectors from an encyclopedia's request log with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship the NumPy code with each task, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
