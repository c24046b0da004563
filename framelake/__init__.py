"""Object-detection analytics on Spark: score media, load the detections, report on them."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
