"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, its operators take
a DataFrame of *documents* with an integer ``doc_id`` column and a ``text`` column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need its dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
