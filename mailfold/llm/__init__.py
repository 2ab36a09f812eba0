"""Preparation of text corpora for language-model training.

The operators take DataFrames of documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) or embeddings and work on Spark at any size;
``jobs`` applies them to the tables of a dataset folder.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers by value, so executors
# need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
