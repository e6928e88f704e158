"""Operators that prepare text for language model training: cleaning, deduplication, scanning and encoding.

All operators follow these conventions:

- Documents are rows with a `text` column and, where rows are compared or positioned, an integer `doc_id`.
- Operators preserve all input rows, including duplicates, and all input columns, and append result columns.
  An input column with the same name as a result column is overwritten; no other names can collide.
  Phrase mining and search return rankings instead, and ignore columns they do not need.
- Null text is treated as an empty string. Empty input produces an empty result with the same columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
