"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (or pages) together
with the job that applies it to stored tables. Nothing outside this package
depends on it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
