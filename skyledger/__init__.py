"""Airline flight analytics on Apache Spark.

Each package depends only on those listed before it: ``functions`` (column expressions), ``storage`` (table store and
checkpoints), ``operators`` (generic DataFrame operators), ``sources`` (readers), ``plans`` (batch jobs on flight
data), and ``streaming`` (jobs that consume the live feed).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
