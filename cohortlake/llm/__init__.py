"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Each has a corresponding ``(spark, corpus)`` job that applies it to a
directory containing ``documents.parquet`` (``doc_id``, ``text``) or ``pages.parquet`` (``page_id``, ``url``, ``html``).
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
