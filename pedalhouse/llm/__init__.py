"""Prepare text for training language models: filter, deduplicate, mix, format and pack it.

Document operators read the integer ``doc_id`` column and ``text`` (plus ``source`` for mixing).
Reporting operators return their own schema and ignore other input columns. Operators that filter
or repeat rows pass all columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
