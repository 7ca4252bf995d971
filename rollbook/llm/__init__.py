"""Text corpus preparation for language model training. No other Rollbook package imports this.

Document operators read ``doc_id`` and ``text`` and follow these conventions:

* other columns are ignored, regardless of name;
* rows with a null id are dropped;
* rows with the same id are deduplicated, keeping the lexicographically greatest text;
* null text is treated as an empty string, and text is never truncated;
* empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need Rollbook installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
