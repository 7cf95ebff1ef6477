"""Rating analytics on Apache Spark: load, profile, split, fit, tune, evaluate and recommend."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
