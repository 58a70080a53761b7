"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. All of its operators follow these conventions:

- Null text is treated as an empty string, and empty input produces an empty result with the usual schema.
- An added column overwrites any input column of the same name. Other input columns never cause name collisions.
- Results are deterministic for given rows and seed, regardless of partitioning or cluster size.
- An input may be scanned more than once, so materialise it if it is expensive to compute or changes between scans.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's functions with each task, so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
