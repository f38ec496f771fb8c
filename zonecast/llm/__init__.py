"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Unless documented otherwise, an operator preserves all
input rows and columns, and any column it adds replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
