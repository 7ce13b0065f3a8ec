"""Text and embedding preprocessing for language model training. The rest of the library does not depend on it.

Each operator has its own module, and ``queries`` applies them to the corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
