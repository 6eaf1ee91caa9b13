"""Spark jobs that build, validate and analyse a catalogue of music artists and their tags."""

import sys

from pyspark import cloudpickle

# Pickle by value so the numpy helpers are serialized with each task and executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
