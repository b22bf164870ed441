"""Preparing text corpora for language-model training: scoring, filtering, de-duplication and packing.

Functions of this package that run inside Spark tasks are sent to the executors by value, so the
package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
