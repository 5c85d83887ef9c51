"""Text corpus preprocessing for language-model training.

Most operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They read only
the columns they document, and an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
