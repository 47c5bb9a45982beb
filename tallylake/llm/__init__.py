"""Text and web page preprocessing for LLM training. The rest of the library does not depend on it.

Executor-side functions are pickled by value, so executors need numpy, pandas and pyarrow but do
not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
