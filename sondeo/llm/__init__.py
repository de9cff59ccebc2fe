"""Operators for preparing text and vectors as language-model training data."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
