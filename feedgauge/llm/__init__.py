"""Text corpus preparation for language model training.

Nothing else in the library depends on this package. Its task code is pickled by value with each job,
so executors need NumPy, pandas, PyArrow, xxhash and tiktoken installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
