"""Text corpus preparation for language model training.

Text operators take a DataFrame with a ``text`` column, plus ``doc_id`` if they compare documents.
Operators that add columns overwrite any with the same name and preserve the rest. Positions are
zero-based code point offsets, and end offsets are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
