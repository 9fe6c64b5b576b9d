"""Operators for preparing text corpora: filtering, deduplication, mixing, packing and model-based scores.

Every operator takes a DataFrame of documents and names the columns it reads, so tables may carry any
further columns. The subpackage is shipped to executors with the tasks that use it; executors need its
third-party libraries (NumPy, PyArrow, zstandard, xxhash, tokenizers) but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
