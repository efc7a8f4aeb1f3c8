"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, they return every input row, including duplicates, with output columns added.
Output columns replace input columns of the same name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow and xxhash but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
