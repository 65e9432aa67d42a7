"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and returns a DataFrame. Unless documented otherwise, it returns one
row per input row, including duplicates, and empty input produces empty output. Other columns pass
through unchanged, including nulls, but an output column overwrites any input column of that name.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
