"""gpsflow: analytics of anonymised vehicle GPS tracks on Spark.

The package's functions travel to Python workers by value, so Arrow-batched
UDFs work on executors where the package is not installed.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
