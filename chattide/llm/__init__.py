"""Operators that turn a raw text corpus into training data for language models.

Document operators read `doc_id` and `text` and ignore other columns unless stated otherwise. Null
text is treated as an empty string. IDs are only passed through, so they may be null or duplicated:
each input row is treated as a separate document.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
