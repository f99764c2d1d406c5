"""Operators that prepare text corpora and conversations for language model training.

Unless documented otherwise, operators treat null text as empty, preserve input columns, and
overwrite any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
