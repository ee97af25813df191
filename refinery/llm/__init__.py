"""Prepare text, chats and embeddings for training language models.

Each operator takes DataFrames and returns a DataFrame; see this package's ``README.md`` for a list.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
