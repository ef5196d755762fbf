"""What a Python worker process keeps between tasks: the tables of one operator at a time."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

T = TypeVar("T")
_held: dict = {}


def keep(key: tuple, make: Callable[[], T]) -> T:
    """The value of ``make``, made once for as long as this worker asks for nothing else.

    Spark reuses workers from stage to stage.  Letting go of the operator before keeps
    their memory at that of the largest operator instead of the sum of all.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]
