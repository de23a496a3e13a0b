"""Text preprocessing for language model training: filtering, deduplication, formatting and packing.

Document operators accept any DataFrame with an integer ``doc_id`` and a ``text`` column, and
handle edge cases consistently:

- Null text is treated as an empty string. Text is read in full, regardless of length.
- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the row with the greatest ``text`` value.
- Other columns are never read, regardless of name. Operators that return documents pass them through,
  except that an integer ``n_chars`` column is updated when the text is shortened.
- Empty input produces an empty result with the usual schema.

Task code is pickled by value, so this package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
