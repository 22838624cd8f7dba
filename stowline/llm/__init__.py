"""Operators that prepare a text corpus for training a language model.

Operators read ``doc_id`` and ``text``, and treat null text as an empty string. Reporting operators
ignore all other columns, regardless of name; operators that filter or rewrite documents pass them
through unchanged. Texts are processed in full, and memory usage scales only with the longest text.
Duplicate rows each get their own result, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
