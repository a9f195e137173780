"""Corpus preparation for LLM training: filtering, classification, deduplication, mixing, tokenization and archives.

Operators take DataFrames with the columns listed in their docstrings and ignore all other columns, regardless of name.
Their Python code is pickled by value with the tasks, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
