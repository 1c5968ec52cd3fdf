"""Operators that turn a raw corpus into training data for language models.

Each operator takes a DataFrame of documents and adds output columns, overwriting input columns of
the same name. All other columns pass through unchanged, regardless of name. Each row is treated as
a document: duplicate rows count as exact copies, and rows with null IDs sort last.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
