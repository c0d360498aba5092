"""Text corpus preparation for language-model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator
documents otherwise:

- Every row is a document, even if its id is null or duplicated. Null text is treated as empty.
- Texts are never truncated. Empty input produces empty output.
- Extra columns pass through unchanged, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
