"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents, pages or vectors;
``queries`` applies them to the tables of a folder. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
