"""Daily store and product data mart for retail chains, built with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value, so executors need only the third-party libraries installed and not dayshelf itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
