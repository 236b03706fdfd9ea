"""Operators that prepare text corpora for training language models.

Nothing else in arcmatch depends on this package. Beyond the library's own requirements it needs
``tokenizers``, ``xxhash`` and ``zstandard``.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value, so executors need the libraries above but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
