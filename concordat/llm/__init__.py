"""Prepare a text corpus for training: filter, deduplicate, mix, tokenise and search it."""

import sys

from pyspark import cloudpickle

# Serialise this package's code into task closures so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
