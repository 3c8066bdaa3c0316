"""Operators that prepare a text corpus for language-model training. ``jobs`` applies them to the input tables.

All operators follow these conventions:

* An operator that returns its input rows preserves all input columns, regardless of their names. An output column
  replaces an input column of the same name.
* Empty input produces an empty result with the usual schema.
* A word is a sequence of characters other than ASCII whitespace.
* Results don't depend on how the input is partitioned.

Code that runs inside tasks is pickled by value, so executors don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
