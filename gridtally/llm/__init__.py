"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrame to DataFrame;
``jobs`` applies them to the tables of a folder. Nothing else in gridtally
imports this package.

The functions that run inside Python workers are pickled by value, so the
workers need the third-party libraries but not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
