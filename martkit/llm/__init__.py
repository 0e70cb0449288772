"""Operators that prepare text corpora for training language models.

Tasks carry this package's code with them, so executors need not have it
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
