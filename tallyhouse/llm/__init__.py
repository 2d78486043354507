"""Text corpus preparation for language-model training: archives, filters, deduplication, mixing and chat formats.

Operators take documents with ``doc_id`` and ``text`` columns and follow these conventions unless noted otherwise:

- Null text is treated as an empty string, and texts are never truncated.
- Each id identifies a single text. Rows with a null id cannot be referenced and are dropped.
- Other input columns are not read, so their names cannot collide with output columns.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle worker-side functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
