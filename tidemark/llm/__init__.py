"""Building blocks of a language-model training corpus: filtering, deduplication, mixing, packing."""

import sys

from pyspark import cloudpickle

# Functions that run on executors carry this package's code with them; executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
