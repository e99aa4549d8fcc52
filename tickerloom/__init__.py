"""Return, risk and strategy analytics for daily price bars, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few functions that run inside tasks are serialized with the job.
# Executors then need NumPy, pandas and Arrow, but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
