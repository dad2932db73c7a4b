"""Text corpus preparation for language model training: scoring, cleaning, mixing and packing.

Each operator is a module that takes and returns DataFrames. ``queries`` applies them to a directory
of tables, and ``support`` contains shared utilities.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
