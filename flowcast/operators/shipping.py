"""Pickle-by-value support, so Python worker code can run on executors without this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module so its functions and classes are serialized with the tasks that use them.

    Anything they call on a worker must come from the same module, another registered module, or a
    package installed on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# Pickling a whole module also pickles the names it imports, including this function, so register this module too.
register_pickle_by_value(__name__)
