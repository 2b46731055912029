"""Executor-side kernels that process Arrow batches whose size is bounded by Spark.

This package imports nothing else from the library and is pickled by value with each task, so the library does not
need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
