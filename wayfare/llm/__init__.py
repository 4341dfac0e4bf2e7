"""Preparation of training text: scoring, deduplication, scanning and mixing of document tables.

Functions of this package that run on executors travel with their tasks, so the
executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
