"""Shipping the package's Python helpers to executors.

UDFs call code in this package. Registering the package for pickling by
value lets executors run them even where the package is not installed; where it is installed
this is harmless.
"""

import sys

from pyspark import cloudpickle


def ship_by_value() -> None:
    cloudpickle.register_pickle_by_value(sys.modules["jobtide"])
