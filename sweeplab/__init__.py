"""sweeplab: Spark-native analytics for parameter-sweep benchmark experiments.

The library generates and counts keyed workloads, expands declared setting
axes into experiment grids and trial plans, turns probe readings and uploaded
result files into typed run logs, and averages, compares and validates runs
per configuration.  Everything is expressed with DataFrame operations so that
Catalyst plans it and the work scales with the input tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions (Pandas UDFs, grouped-map functions) to Python
# workers by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
