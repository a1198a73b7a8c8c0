"""Preparation of text and vector corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to the corpus tables.  Functions that run in Python workers are pickled
by value, so executors need numpy, pyarrow and the tokenizer library but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
