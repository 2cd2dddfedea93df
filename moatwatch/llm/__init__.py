"""Operators that prepare a text corpus for training a language model.

Spark handles partitioning, shuffles, grouping and joins. Within each task, NumPy hashes text in
blocks of bounded size. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
