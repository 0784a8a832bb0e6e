"""Serialization support so executors can run this library's Python helpers without installing it."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module's functions and classes to be pickled into tasks by value instead of by reference."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
