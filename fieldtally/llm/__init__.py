"""Prepare text corpora for training: filtering, deduplication, tokenization and sharding.

Every operator takes a DataFrame and the names of its ID and text columns. Unless documented
otherwise, it returns one row per input row with result columns added: duplicates are preserved,
other columns pass through, columns with a conflicting name are overwritten, and empty input gives
empty output. Texts are always processed whole, so task memory scales with the longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
