"""Shipping task-side Python code to executors."""

from __future__ import annotations

_SHIPPED: set = set()


def ship_by_value(module) -> None:
    """Serialise ``module``'s functions by value into tasks that use them.

    Executors then need only NumPy and pandas, not this package installed.
    """
    if module.__name__ in _SHIPPED:
        return
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)
    _SHIPPED.add(module.__name__)
