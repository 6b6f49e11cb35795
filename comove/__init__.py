"""comove: correlation structure and market-regime analysis of many aligned
price series, as PySpark DataFrame jobs.

Subpackages:

* ``sources``   -- raw snapshot feed, CSV price files, wide layouts;
* ``functions`` -- shared column expressions;
* ``operators`` -- panel, statistics, correlation, regimes, features,
  classification and structure operators (DataFrame → DataFrame);
* ``plans``     -- the analysis jobs that chain operators and write tables;
* ``streaming`` -- the same cleaning and flags maintained from a stream.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Spark tasks (the grouped pandas
# fits) are shipped to the Python workers by value, so executors can run them
# without the package being installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
