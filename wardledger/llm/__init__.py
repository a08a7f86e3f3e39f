"""Text preprocessing for LLM training: cleaning, scanning, counting, searching and mixing.

The operators take DataFrames with the columns ``doc_id`` and ``text``; ``queries`` applies each to
the tables in a directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
