"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column,
and follows these conventions unless its docstring says otherwise:

- It returns the input rows with its results as additional columns. An input column with the
  same name as an output column is replaced; all others pass through.
- Null text is treated as an empty string, and an empty input produces an empty result.
- Rows with the same id and text are one document and get the same results. Rows that share
  only the id are distinct documents, ordered by a hash of the text. Null ids sort last.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
