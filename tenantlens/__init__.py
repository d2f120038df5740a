"""tenantlens: multi-tenant B2B marketing analytics on Spark.

The package cleans raw campaign, account, event and ad-spend tables, builds
the marketing marts (channel and account rankings, the monthly engagement
trend with its incremental refresh, campaign efficiency and budget
variance), diagnoses the raw data and runs the declared data tests.  Every
job is a plain function from DataFrames (or a source folder) to a
DataFrame, so Catalyst plans the whole pipeline.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the query, so that
# the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
