"""Operators that turn a corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator reads the full text,
treats null text as empty, and ignores or passes through unused columns, regardless of their names.
Empty input produces empty output. When splitting text into words or tokens, invalid UTF-8 bytes
are treated as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
