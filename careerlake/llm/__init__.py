"""Operators that turn a raw text corpus into training data for language models.

Filtering: `quality`, `language`, `url_filter`. Deduplication: `simhash`, `embedding_dedup`.
Test-set overlap: `decontamination`. Output: `packing`, `token_files`, `chat`, `sharding`.
`jobs` applies each operator to a directory of tables.

Task code is pickled by value, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
