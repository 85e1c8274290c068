"""tideway: data movement and change replication on Spark DataFrames."""

from pyspark import cloudpickle

import tideway as _package

# Executors need no installed copy of tideway: package functions that run in
# Python workers (user functions, pandas UDFs) are pickled by value.
cloudpickle.register_pickle_by_value(_package)
