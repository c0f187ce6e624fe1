"""Preparation of text corpora for language-model training: extract, filter, deduplicate, score, mix and format."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
