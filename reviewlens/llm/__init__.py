"""Operators that prepare text, vectors and conversations for model training.

Their Python functions travel with the tasks that run them, so executors need
the public libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
