"""Ship the few functions that run in Python workers to executors that don't have this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value with the tasks that use them, so that workers need not import it.

    Those functions may call only their own module, the standard library and PySpark's dependencies.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
