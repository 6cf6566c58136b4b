"""Daily market reports, audits and analytics from minute bars, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few numpy routines used in tasks are serialized with the job and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
