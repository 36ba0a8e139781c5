"""Operators that turn raw documents into training data for language models.

All operators expect documents with a string column ``text`` and an integer column ``doc_id``.
Null text is treated as an empty string. Other columns pass through unchanged, unless an operator
overwrites them with an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
