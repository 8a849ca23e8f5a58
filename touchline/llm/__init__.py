"""Operators that prepare text for language-model training, each a function on DataFrames.

Functions of this package travel to Spark's Python workers by value, so the workers need its
third-party libraries but not the package itself."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
