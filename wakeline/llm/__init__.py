"""Operators that turn a crawl into training data for language models. Nothing else in wakeline depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
