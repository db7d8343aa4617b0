"""Prepare text, embeddings and conversations for training language models.

Each operator takes DataFrames and returns a DataFrame. ``queries`` applies them to a folder
of tables. Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
