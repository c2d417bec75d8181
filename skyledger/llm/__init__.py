"""Text preprocessing for language-model training: filtering, deduplication, redaction, tokenization and scoring.

Nothing else in the library imports this package. Its operators take and return DataFrames; ``jobs`` applies
each of them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
