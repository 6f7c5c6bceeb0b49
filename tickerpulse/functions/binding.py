"""Evaluate an expression once and reuse it inside a larger expression.

Catalyst inlines a column into every place that refers to it, and inside the
lambda of a higher-order function that means once per array element. Binding
the value to a lambda variable of a one-element ``transform`` makes every use
a cheap variable reference, so each array is built exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, evaluated once per row."""
    return F.get(F.transform(F.array(value), body), 0)
