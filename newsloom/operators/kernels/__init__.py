"""Vectorised kernels that run inside Spark tasks on Arrow tables of bounded size.

Spark has no matrix multiplication, and expressing it as rows would multiply the shuffle size by the vector
dimension. This package imports nothing else from the library and is pickled by value with the tasks, so the
library need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
