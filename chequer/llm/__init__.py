"""Operators that prepare text corpora for language-model training.

Functions of this package travel to executors by value, so that a cluster needs
only numpy and pyarrow there, not an installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
