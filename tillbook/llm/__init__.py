"""Text corpus preprocessing for language model training: filtering, deduplication and encoding.

Operators take documents as rows of ``doc_id`` and ``text`` and ignore any other column. ``jobs``
applies each operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
