"""Shelfmark: read, verify, publish and govern a catalog of versioned datasets with Spark."""

import sys

from pyspark import cloudpickle

from shelfmark.catalog import Catalog
from shelfmark.session import build_session

# Pickle the few executor-side helpers by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Catalog", "build_session"]
