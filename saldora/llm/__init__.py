"""Prepare text corpora for language-model training: scoring, filtering, deduplication, mixing and archiving."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
