"""Operators that turn a raw text corpus into training data for a language model.

All operators follow these conventions:

- Every input row gets a result regardless of its ID. IDs may be null or duplicated.
- Texts are never truncated, and empty input produces empty output.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
- Results depend only on the input rows, not on their order or file layout.
"""

from pyspark import cloudpickle

import longshot

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(longshot)
