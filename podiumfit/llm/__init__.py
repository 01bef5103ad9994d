"""Operators that turn a web-scale text corpus into training data for language models.

Nothing else in the library imports this subpackage. Prebuilt jobs are in :mod:`podiumfit.llm.jobs`.

Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
