"""Text corpus preparation for language-model training.

Every operator takes a DataFrame with an integer id column and handles bad ids the same way: rows
with a null id are dropped, and the rest are deduplicated by id, keeping the row that sorts last.
Operators read only the columns they need, so extra columns cannot collide with internal names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
