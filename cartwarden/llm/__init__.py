"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Operators that add
columns preserve the input columns, overwriting any with the same name as an output column. Intermediate tables are
written to ``spark.checkpoint.dir``, so losing an executor requires recomputing at most the current step.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
