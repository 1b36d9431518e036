"""Operators that prepare text for training language models.

Document operators take a DataFrame with ``doc_id`` (bigint) and ``text`` and add result columns.
A result column replaces an input column of the same name; all others pass through. Operators scan
their input more than once, so it should be materialized. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
