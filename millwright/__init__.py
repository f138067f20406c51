"""Spark pipelines that turn work-order forms into audited tables, a star schema and maintenance analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
