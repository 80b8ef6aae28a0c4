"""matchlake: football match analytics on Spark.

Landed match documents (one JSON text per match) are parsed with one explicit
schema, reduced to one current document per match, flattened into staging
tables, joined into marts and turned into features, reports and predictions.
Every job is a plain ``DataFrame -> DataFrame`` function so it composes into
larger plans and lets Catalyst prune, push down and reuse exchanges.
"""

import sys

try:
    # Ship this package's functions to Python workers by value, so pandas
    # batch functions run on executors where the package is not installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__all__ = ["session"]
