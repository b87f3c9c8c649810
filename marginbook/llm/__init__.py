"""Text preprocessing for language model training: cleaning, scoring, mixing and tokenising a corpus.

Operators take a DataFrame with `doc_id` and `text` and select only the columns they need, so extra
columns never cause name collisions. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
