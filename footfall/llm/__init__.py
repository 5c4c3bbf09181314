"""Operators that turn a web corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Words are delimited by ASCII whitespace.
- Duplicate rows each get the same result, and empty input produces empty output.
- Other columns pass through unchanged, unless a result column of the same name replaces them.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
