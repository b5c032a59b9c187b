"""Operators that turn a raw text corpus into training data for language models.

The rest of the library does not import this package. See `queries` for the entry points.

Operators read only their documented columns. A *document* is identified by the composite key
(`doc_id`, `text`): rows that match on both are one document and get the same result, rows that
share only the ID are different documents, and null is a valid ID.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
