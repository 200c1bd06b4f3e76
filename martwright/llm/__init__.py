"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

All operators follow the same conventions. Null text is treated as an empty string. Empty input produces an
empty result. Columns that an operator does not read never affect its result, and an output column overwrites
any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task. Executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
