"""Operators that turn raw text, web pages and conversations into training data.

All operators follow these conventions:

- Null text is treated as an empty string, and each text is always processed in full.
- Results do not depend on ids being unique or non-null, unless a docstring says otherwise.
- Input columns may have any name. An output column overwrites an input column of the same name.
- Intermediate results are written as Parquet to the shared scratch directory, so they survive
  executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
