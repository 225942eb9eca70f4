"""Capacity analytics for cloud fleets on Apache Spark.

Pools contain hosts, hosts run VMs, and VMs run their owners' tasks. ``fleetfit.operators`` provides
the DataFrame transformations, ``fleetfit.streaming`` their streaming equivalents, and
``fleetfit.plans`` the jobs that read a data directory and publish tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
