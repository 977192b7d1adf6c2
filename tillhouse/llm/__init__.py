"""Prepare a text corpus for language-model training: filtering, deduplication, scanning and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text is treated
as empty, texts are always processed in full, and columns that an operator does not reference never affect it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
