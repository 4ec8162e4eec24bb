"""Shipping Python task functions to executors.

Functions run by ``applyInPandas`` or ``applyInPandasWithState`` are
pickled by value, so executors need neither this package installed nor a
copy on their path.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to executors."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
