"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators that add columns preserve all rows and all other columns; an input column with the same name as an
output column is overwritten. Nothing else in sparkmart imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not sparkmart itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
