"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator:

* takes documents with ``doc_id`` and ``text`` columns and returns one row per input row, so
  duplicate rows are preserved and empty input produces empty output;
* passes other columns through, overwriting any that share a name with an output column;
* processes each text in full, without truncation.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
