"""Preparing text corpora for language-model training: filters, deduplication, scans and packing.

Functions of this package that run in Spark's Python workers travel inside the
job, so executors need numpy, pandas and the text libraries but no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
