"""Corpus preparation for language-model training: filtering, deduplication, scans and tokenization.

Operators take a DataFrame and the names of its id and text columns. They read only those columns, so
other columns may have any name. Ids are integers, and null text is treated as empty. Each task holds a
bounded batch of documents in memory at a time, and documents are never split across batches.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
