"""Credit scoring for small businesses on Apache Spark.

``functions`` contains column expressions, ``sources`` readers and writers, and ``operators``
DataFrame transformations. ``models`` and ``explain`` provide classifiers and model explanations.
``plans`` and ``streaming`` combine these into batch and streaming jobs, and ``queries`` provides
predefined reports over a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
