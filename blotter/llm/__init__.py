"""Operators that turn a table of documents into training data for language models.

Nothing else in the library depends on this package. See ``corpus.Corpus`` for how all operators
handle null IDs, null texts, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
