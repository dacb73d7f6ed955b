"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and the thin query
that applies it to the tables of a folder. Nothing outside this package
imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, so that these
# need numpy, pyarrow and the tokenizer libraries, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
