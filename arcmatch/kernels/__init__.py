"""Small NumPy steps that run inside tasks, on pieces whose size the calling plan has bounded."""

import sys

from pyspark import cloudpickle

# The functions travel with the tasks, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
