"""tastemap: collaborative filtering over tables of user-item ratings, on Spark.

Cleaning and profiling of landed rating lines, evaluation splits, item-item
neighbour models, latent-factor models, ranking metrics and the jobs that
combine them, all as DataFrame jobs.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package

__version__ = "0.1.0"
