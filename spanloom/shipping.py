"""Serialization of the library's Python task functions for executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that use them.

    Executors then need only third-party packages, not an installed copy of this library.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
