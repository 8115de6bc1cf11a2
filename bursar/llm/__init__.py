"""Text corpus preparation for LLM training: filtering, deduplication, scoring, search, mixing and packing.

Documents are a DataFrame with an integer `doc_id` and a string `text`. Both may contain duplicates or nulls.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
