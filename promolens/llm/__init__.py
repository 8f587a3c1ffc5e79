"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Documents have the columns ``doc_id`` and ``text``; web pages have ``page_id``, ``url`` and
``html``. Ids may be null or duplicated, and no operator relies on them as unique keys. Extra
columns, regardless of name, are ignored by reports and passed through by operators that return
documents. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
