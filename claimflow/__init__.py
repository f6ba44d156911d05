"""Pharmacy-claims analytics on Spark.

Loads claims, reversals and pharmacy listings, validates them, and computes
claim metrics, cheapest chains, common quantities and the data-quality and
pricing reports around them — all as lazy DataFrame plans.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few Python functions that run inside Spark tasks (Arrow batch writers,
# keyed streaming state) are shipped to executors by value, so executors
# need PySpark, pandas and pyarrow but not this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
