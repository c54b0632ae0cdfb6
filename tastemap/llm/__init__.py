"""Preparing text corpora for language-model training, as Spark jobs.

Tokenising, sharding, packing, exact and near de-duplication, quality and
toxicity scoring, main-text extraction and exact vector search. Functions that
run inside tasks are shipped by value, so workers need numpy and pyarrow but
not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
