"""Operators that turn web pages and raw documents into training data for language models.

All operators handle edge cases as follows. See each operator's docstring for additional rules.

- Null text is treated as an empty string. Input text is never truncated.
- Row-wise operators return one row per input row, including duplicates.
- Operators that compare rows identify them by id. Rows with a null id are dropped, and a
  repeated row is not reported as a duplicate of itself.
- Ties are broken by the smallest id, so results do not depend on row order or partitioning.
- Empty input produces empty output. Unused columns never affect an operator.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
