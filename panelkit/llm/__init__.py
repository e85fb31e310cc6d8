"""Preparing text corpora at scale: URL filtering, quality rules and models,
near-duplicate removal, source mixing, packing, WARC archives, vector search
and language identification.

Operators are functions over DataFrames; :mod:`panelkit.llm.jobs` applies
each with production parameters to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
