"""Text corpus preparation for language model training. Nothing else in the library needs this.

Functions that run in tasks are pickled by value, so executors do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
