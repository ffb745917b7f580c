"""Operators that prepare text and vectors for training language models.

Functions of this package travel to the executors by value, so a job needs no installed copy there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
