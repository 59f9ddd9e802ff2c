"""Operators that prepare text, pages, chats and vectors as training data."""

import sys

from pyspark import cloudpickle

# Task code travels with each task, so executors need only the Python libraries it uses.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
