"""Operators for preparing language-model training data with Spark.

Each module holds one operator as functions over DataFrames; ``entrypoints`` binds
them to a folder of Parquet tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so that executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
