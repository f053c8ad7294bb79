"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this subpackage. Each operator takes and returns DataFrames;
``queries`` runs them on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
