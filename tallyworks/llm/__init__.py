"""Operators that prepare text for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
