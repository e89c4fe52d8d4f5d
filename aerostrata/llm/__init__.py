"""Operators that turn raw documents, pages and chats into training data for language models.

Nothing else in the library depends on this package. Executor-side code is pickled by value, so
executors need NumPy, PyArrow, xxhash and tokenizers installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
