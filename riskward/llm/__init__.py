"""Text corpus preparation for language model training: filtering, deduplication, scoring and mixing.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text``. Null text is treated as empty, empty
input produces empty output, and other columns are ignored unless an operator documents that it preserves them.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
