"""Operators that turn a corpus of raw documents into training data for language models.

A document table has ``doc_id`` and ``text`` columns. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Other columns pass through regardless of name, except that an operator's documented output
  columns overwrite input columns of the same name.
- Empty input produces an empty table with the usual output schema.
- Results are independent of row order and partitioning, up to floating-point rounding.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
