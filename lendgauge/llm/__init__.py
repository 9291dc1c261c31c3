"""Operators that turn raw pages, documents and conversations into training data for language models.

Document operators take a DataFrame with `doc_id` and `text` and ignore any other columns, regardless of name.
Texts are read without truncation. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party dependencies installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
