"""Text preprocessing for language model training.

*Documents* are rows with a bigint ``doc_id`` and a ``text``. Operators read only those columns, so
extra columns never collide with internal ones, and filters preserve all input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
