"""Preparation of text corpora for language-model training: filtering, deduplication, scoring and mixing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read only the
columns they specify, so other columns can have any name. Null text is treated as empty, and empty input
produces empty output. Cross-document operators first apply ``corpus.deduplicate_by_doc_id``;
the others return one row per input row, regardless of its ID.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
