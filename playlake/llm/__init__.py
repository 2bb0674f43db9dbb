"""Operators for preparing text as language-model training data.

Each module holds one operator; ``jobs`` applies them to whole tables.  Text is
handled in Arrow batches with NumPy inside the tasks, while Spark partitions,
shuffles and joins the rows; the mixing and personal-data operators use
DataFrame functions alone.

Functions of this package travel to the executors with the tasks that call them,
so the library need only be installed where the session is.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
