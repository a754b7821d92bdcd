"""Standardize billing exports from many source systems and reconcile them with a ledger."""

import sys

from pyspark import cloudpickle

from tieout.config import ConfigError, JobConfig, LedgerConfig, SystemConfig

__all__ = ["ConfigError", "JobConfig", "LedgerConfig", "SystemConfig"]

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
