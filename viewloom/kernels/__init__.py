"""NumPy routines that Spark tasks run on one bounded batch or tile at a time.

They are pickled by value with the tasks, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
