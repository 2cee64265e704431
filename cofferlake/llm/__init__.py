"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

Each operator takes and returns DataFrames; ``jobs`` applies them to the tables in a directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
