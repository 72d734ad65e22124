"""Preparing training text at scale: one operator per module, each on DataFrames.

Functions that Spark runs in Python workers travel with the job, so executors need only
PySpark, PyArrow, NumPy and the tokenizer libraries installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
