"""Serialization support for NumPy routines that run on executors."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle

Kernel = TypeVar("Kernel", bound=Callable)


def runs_in_tasks(kernel: Kernel) -> Kernel:
    """Register the module of ``kernel`` for pickling by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[kernel.__module__])
    return kernel
