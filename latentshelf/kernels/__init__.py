"""NumPy routines that run inside tasks, each on one bounded block of Arrow data.

They travel with the tasks that call them, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
