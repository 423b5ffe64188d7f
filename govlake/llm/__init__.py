"""Operators that prepare a text corpus for training language models.

Nothing else in govlake depends on this subpackage. Its task code is pickled by value with each job,
so executors need NumPy, pandas and PyArrow, but do not need govlake installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
