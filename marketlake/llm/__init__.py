"""Preparation of language-model training data: cleaning, deduplication, formatting and packing of a corpus."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so workers don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
