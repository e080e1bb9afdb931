"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Every operator takes DataFrames with the
columns ``doc_id`` and ``text``; :mod:`rollbook.llm.queries` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
