"""Operators for preparing large text corpora for language-model training.

Every operator takes a DataFrame and returns a DataFrame.  Where a result
belongs to an input row, that row comes back whole in the struct column
``doc`` beside the result columns, so input columns of any name are safe and
``select("doc.*")`` restores the input layout.
"""

import sys

from pyspark import cloudpickle

# Python code that runs in tasks travels with the job: executors need the
# third-party packages but no copy of this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
