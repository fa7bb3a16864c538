"""Operators that prepare text corpora, dialogues and embeddings for training language models.

Nothing else in the library depends on this package. See its ``README.md`` for a list of operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
