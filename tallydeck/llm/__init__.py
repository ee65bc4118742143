"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. Documents are rows with an integer ``doc_id`` and a ``text``.
Operators that add columns overwrite input columns with the same names and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's helpers by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
