"""Getting the few Python helpers that run inside tasks to the executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so that executors need not install the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
