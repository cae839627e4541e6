"""Conversational product search on Spark.

Counterhand provides the batch and streaming pipelines behind a shopping assistant: it parses
shopper messages, searches a catalog and an FAQ, tracks dialogue state, and trains the models for
these tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
