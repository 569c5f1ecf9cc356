"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Unless documented otherwise:

- null text is treated as an empty string, and long text is never truncated;
- documents are keyed by id: rows with the same id count once, and rows with a null id are dropped;
- extra columns are ignored regardless of name, and functions that filter documents pass them through unchanged;
- empty input produces an empty result with the usual schema;
- ties are broken by the smallest id, and results are independent of row order and partitioning.

Intermediate tables are written to the cluster's shared checkpoint directory, so losing an executor
only requires rerunning its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors only need its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
