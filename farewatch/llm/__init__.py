"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with ``doc_id`` and ``text``. Other columns are passed
through or ignored, and are overwritten only if they share a name with an output column. Reused
intermediate results are materialized in the session's shared folder, so losing an executor only
reruns its tasks. Empty input produces empty output. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
