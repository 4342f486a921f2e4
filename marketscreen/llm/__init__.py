"""Prepare text for language-model training: filter, deduplicate, decontaminate, mix and shard.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in
the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
