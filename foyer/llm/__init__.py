"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate, mix and shard it.

The operators take a DataFrame with `doc_id` and `text`. Those that add columns overwrite any of the same name and
preserve all others. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value with each task, so executors need NumPy and PyArrow but not this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
