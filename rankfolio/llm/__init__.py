"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Its task functions are pickled by value, so executors need NumPy,
PyArrow and the packages in the ``llm`` extra, but not the library itself.

Spark's Arrow batch size is session-wide. Unless ``spark.sql.execution.arrow.maxBytesPerBatch`` is already set, the
first operator that runs Python on the executors lowers it to 8 MB for the rest of the session.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
