"""Ratings analytics and collaborative filtering on Spark."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that they ship with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
