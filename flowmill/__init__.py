"""flowmill: batch and streaming analytics jobs on Spark DataFrames.

Python code that runs on executors (pandas functions, keyed state) is
pickled by value, so executors need only PySpark, pandas and NumPy, not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
