"""Prepare a text corpus for language-model training.

Each operator is defined in its own module, takes DataFrames and returns a DataFrame. Documents
have ``doc_id`` and ``text`` columns. Operators that add columns overwrite input columns with the
same names and pass all others through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
