"""Operators that prepare training text: filters, de-duplication, mixing, packing.

The Python functions of this package travel to Spark's workers by value, so
executors need numpy, pandas and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
