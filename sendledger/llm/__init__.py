"""Operators that turn raw documents and web pages into training data for language models.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- every input row produces its own output row, even if its id is null or the row is a duplicate;
- other columns, regardless of name, are ignored by operators that compute document features, and pass
  unchanged through those that filter or upsample documents;
- empty input produces an empty result with the same output schema.

Data that is read more than once is materialized in the session's ``spark.checkpoint.dir`` to survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
