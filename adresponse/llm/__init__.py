"""Text-corpus operators for preparing language-model training data.

Functions that run inside Spark tasks travel with the task (pickled by value),
so executors need NumPy, PyArrow and the tokenizer packages, but no copy of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
