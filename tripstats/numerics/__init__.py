"""Small NumPy helpers that run inside Spark tasks, on rows that Spark has already grouped and aggregated.

They are pickled by value with the tasks that use them, so executors don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
