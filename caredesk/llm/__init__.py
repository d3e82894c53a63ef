"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this package. Its executor-side functions are pickled by
value, so executors need numpy and pyarrow but do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
