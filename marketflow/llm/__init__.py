"""Preparation of text corpora for model training: cleaning, matching,
mixing and sharding of documents, each as a distributed Spark job.

Tasks carry the functions of this package with them, so that executors need
only the third-party modules it uses.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
