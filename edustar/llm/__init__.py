"""Operators for preparing text corpora: deduplication, filtering, scoring, mixing, tokenizing.

Every operator takes a DataFrame with an integer id and a text column (their
names are parameters) and spreads its work with Spark. Python code that runs
inside tasks is sent along with the tasks, so executors need only PySpark,
NumPy, PyArrow and, for the tokenizing operators, the tokenizer library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
